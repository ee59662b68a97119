WITH $export, $lines,
monthly AS (
    SELECT usage_month, {project_id: project_id, service_description: service_description,
        currency: currency} AS item, (sum(net) * 1000000)::HUGEINT AS m
    FROM lines WHERE usage_month IS NOT NULL GROUP BY ALL
),
previous AS (SELECT (usage_month + INTERVAL 1 MONTH)::DATE AS usage_month, item, m FROM monthly),
paired AS (
    SELECT coalesce(a.usage_month, b.usage_month) AS usage_month, coalesce(a.item, b.item) AS item,
        a.m AS now_m, b.m AS before_m, coalesce(a.m, 0) - b.m AS gap
    FROM monthly AS a FULL JOIN previous AS b
        ON a.usage_month = b.usage_month AND a.item IS NOT DISTINCT FROM b.item
)
SELECT usage_month, item.*, coalesce(now_m, 0) / 1000000 AS net_cost,
    coalesce(before_m, 0) / 1000000 AS previous_net_cost,
    (20000 * gap + sign(gap) * abs(before_m)) // (2 * nullif(abs(before_m), 0)) / 100 AS change_pct,
    CASE WHEN before_m IS NULL THEN 'new' WHEN now_m IS NULL THEN 'stopped' ELSE 'continuing' END
        AS status
FROM paired
WHERE usage_month > (SELECT min(usage_month) FROM monthly)
    AND usage_month <= (SELECT max(usage_month) FROM monthly)
