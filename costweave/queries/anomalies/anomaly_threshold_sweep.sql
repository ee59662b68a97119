WITH $export, $lines, $daily,
with_past AS (
    SELECT *, row_number() OVER () AS row_id, list_reverse(list(net_cost) OVER (
        PARTITION BY project_id, service_description
        ORDER BY usage_date NULLS FIRST, project_name NULLS FIRST, currency NULLS FIRST
        ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)) AS past
    FROM daily
),
history AS (
    SELECT * EXCLUDE (past), list_sum(past[1:lookback]) AS past_total,
        list_count(past[1:lookback]) AS past_count
    FROM (SELECT *, unnest([3, 7, 14, 28]) AS lookback FROM with_past)
),
$scored,
marked AS (
    SELECT *, bool_or(is_anomaly AND lookback = 7) OVER (PARTITION BY row_id) AS by_default,
        dense_rank() OVER (ORDER BY project_id, service_description) AS series
    FROM scored
),
settings AS (
    SELECT *, unnest([5, 20, 100]) AS min_difference
    FROM (SELECT *, unnest([50, 100, 200]) AS min_increase_pct
        FROM (SELECT unnest([3, 7, 14, 28]) AS lookback))
)
SELECT settings.*, count(row_id) AS flagged_rows, count(DISTINCT series) AS flagged_series,
    count(*) FILTER (by_default) AS also_default
FROM settings LEFT JOIN marked
    ON marked.lookback = settings.lookback AND mean_t > 0
    AND 100 * rise_t >= min_increase_pct * mean_t AND rise_t >= 10000 * min_difference
GROUP BY ALL
