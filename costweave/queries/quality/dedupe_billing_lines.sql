WITH billing AS (
    SELECT *, row_number() OVER (
        PARTITION BY billing_account_id, service, sku, usage_start_time, usage_end_time, project,
            labels, cost, currency, usage, credits, cost_type
        ORDER BY export_time NULLS LAST) = 1 AS kept
    FROM (SELECT * FROM billing_export UNION ALL BY NAME SELECT * FROM billing_export_b)
),
$lines
SELECT usage_date, project_id, currency, count(*) FILTER (kept) AS kept_lines,
    count(*) FILTER (NOT kept) AS dropped_lines, sum(if(kept, net, 0))::DOUBLE AS kept_net,
    sum(if(kept, 0, net))::DOUBLE AS dropped_net, max(export_time) FILTER (kept) AS last_export_time
FROM lines GROUP BY ALL
