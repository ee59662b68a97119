WITH $export, $lines, $daily,
mornings AS (SELECT DISTINCT usage_date AS checked FROM lines WHERE usage_date IS NOT NULL),
snapshots AS (
    SELECT checked, usage_date, service_description, project_id, project_name, currency,
        round(sum(gross) + sum(credit), 4) AS net_cost
    FROM mornings JOIN lines ON coalesce(usage_date, DATE '0001-01-01') <= checked
    WHERE export_time IS NULL OR epoch_us(export_time) <= epoch_us(checked + INTERVAL 35 HOUR)
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT * FROM daily
),
history AS (
    SELECT *, sum(net_cost) OVER earlier AS past_total, count(net_cost) OVER earlier AS past_count
    FROM snapshots
    WINDOW earlier AS (
        PARTITION BY checked, project_id, service_description
        ORDER BY usage_date NULLS FIRST, project_name NULLS FIRST, currency NULLS FIRST
        ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
),
$scored,
sides AS (
    SELECT usage_date, project_id, service_description,
        max(percentage_increase) FILTER (checked IS NOT NULL) AS morning_increase,
        max(percentage_increase) FILTER (checked IS NULL) AS final_increase
    FROM scored WHERE is_anomaly AND usage_date = coalesce(checked, usage_date) GROUP BY ALL
)
SELECT usage_date, project_id, service_description,
    CASE WHEN morning_increase IS NULL THEN 'missed' WHEN final_increase IS NULL THEN 'cleared'
        ELSE 'confirmed' END AS outcome,
    morning_increase, final_increase
FROM sides
