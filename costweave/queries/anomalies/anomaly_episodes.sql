WITH $export, $lines, $daily, $history, $scored,
flagged_days AS (
    SELECT project_id, service_description, usage_date, sum(rise_t) AS excess, max(ratio_t) AS peak
    FROM scored WHERE is_anomaly AND usage_date IS NOT NULL GROUP BY ALL
),
marked AS (
    SELECT *, usage_date - row_number() OVER (
        PARTITION BY project_id, service_description ORDER BY usage_date)::INT AS episode
    FROM flagged_days
)
SELECT project_id, service_description, min(usage_date) AS start_date, max(usage_date) AS end_date,
    count(*)::INT AS day_count, sum(excess) / 10000 AS excess_cost,
    max(peak) / 100 AS peak_increase,
    if(max(peak) > 20000, 'red', 'yellow') AS severity
FROM marked GROUP BY project_id, service_description, episode
