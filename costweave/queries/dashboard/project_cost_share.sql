WITH $export, $lines, $daily,
parts AS (
    SELECT currency, project_id, (sum(net_cost) * 10000)::HUGEINT AS part FROM daily GROUP BY ALL
),
totals AS (SELECT *, sum(part) OVER (PARTITION BY currency) AS total FROM parts)
SELECT currency, project_id, part / 10000 AS net_cost,
    (20000 * part + sign(part) * abs(total)) // (2 * nullif(total, 0)) / 100 AS share_pct
FROM totals
