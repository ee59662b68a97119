WITH stored AS (
    WITH billing AS (
        SELECT * FROM billing_export
        WHERE export_time IS NULL OR export_time < TIMESTAMPTZ '2024-03-01 00:00:00+00'
    ),
    $lines, $daily, $history, $scored
    SELECT * FROM scored
),
$export, $lines, $daily, $history, $scored
SELECT a.usage_date, a.service_description, a.project_id, a.project_name, a.currency, a.net_cost,
    a.avg_cost_past_7_days, a.cost_difference, a.percentage_increase, a.is_anomaly,
    if(b.is_anomaly IS NULL, 'inserted', 'updated') AS change, b.is_anomaly AS was_anomaly
FROM scored AS a LEFT JOIN stored AS b
    ON (a.usage_date, a.service_description, a.project_id, a.project_name, a.currency)
    IS NOT DISTINCT FROM
        (b.usage_date, b.service_description, b.project_id, b.project_name, b.currency)
WHERE (a.cost_t, a.mean_t, a.rise_t, a.ratio_t, a.is_anomaly)
    IS DISTINCT FROM (b.cost_t, b.mean_t, b.rise_t, b.ratio_t, b.is_anomaly)
