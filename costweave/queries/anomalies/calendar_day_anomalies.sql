WITH $export, $lines, $daily, $pooled,
spans AS (
    SELECT series, project_id, service_description, currency,
        min(usage_date) AS first_day, max(usage_date) AS last_day
    FROM pooled GROUP BY ALL
),
calendar AS (
    SELECT *, first_day + unnest(range(last_day - first_day + 1))::INT AS usage_date FROM spans
),
filled AS (
    SELECT calendar.*, pooled.series IS NULL AS is_gap,
        coalesce(net_cost, 0) AS net_cost
    FROM calendar LEFT JOIN pooled
        ON calendar.series = pooled.series AND calendar.usage_date = pooled.usage_date
),
history AS (
    SELECT *, sum(net_cost) OVER earlier AS past_total, count(*) OVER earlier AS past_count
    FROM filled
    WINDOW earlier AS (PARTITION BY series ORDER BY usage_date
        ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
),
$scored
SELECT usage_date, project_id, service_description, currency, is_gap, net_cost,
    avg_cost_past_7_days, cost_difference, percentage_increase, is_anomaly
FROM scored
