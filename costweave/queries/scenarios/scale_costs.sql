WITH unchanged AS (WITH $export, $lines, $daily, $history, $scored SELECT * FROM scored),
billing AS (
    SELECT * REPLACE (if(service.description = 'Compute Pool'
        AND make_timestamp(epoch_us(usage_start_time))::DATE
            = (SELECT max(usage_date) - 5 FROM unchanged),
        round(cost::DECIMAL(24, 6) * 12, 4)::DOUBLE, cost) AS cost)
    FROM billing_export
),
$lines, $daily, $history, $scored
SELECT a.usage_date, a.service_description, a.project_id, a.project_name, a.currency, a.net_cost,
    a.avg_cost_past_7_days, a.cost_difference, a.percentage_increase, a.is_anomaly,
    b.net_cost AS net_cost_before, b.is_anomaly AS was_anomaly
FROM scored AS a JOIN unchanged AS b
    ON (a.usage_date, a.service_description, a.project_id, a.project_name, a.currency)
    IS NOT DISTINCT FROM
        (b.usage_date, b.service_description, b.project_id, b.project_name, b.currency)
