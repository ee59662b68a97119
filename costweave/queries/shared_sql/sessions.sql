marked AS (
    SELECT *, max(usage_end_time) OVER (PARTITION BY project_id, sku_id, currency
        ORDER BY usage_start_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_end
    FROM lines
    WHERE project_id IS NOT NULL AND sku_id IS NOT NULL AND usage_end_time > usage_start_time
),
placed AS (
    SELECT *, max(if(epoch_us(usage_start_time) - epoch_us(latest_end) <= 3600000000, NULL,
            usage_start_time))
        OVER (PARTITION BY project_id, sku_id, currency ORDER BY usage_start_time) AS session_start
    FROM marked
),
sessions AS (
    SELECT project_id, sku_id, currency, session_start, max(usage_end_time) AS session_end,
        count(*) AS line_count, sum(net)::DOUBLE AS net_cost
    FROM placed GROUP BY ALL
)
