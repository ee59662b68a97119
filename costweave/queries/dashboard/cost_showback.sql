WITH $export, $lines, $allocation,
parts AS (
    SELECT cost_center, environment, (sum(net_cost) * 10000)::HUGEINT AS part
    FROM allocation GROUP BY ALL
),
totals AS (SELECT *, sum(part) OVER () AS total FROM parts)
SELECT cost_center, environment, part / 10000 AS net_cost,
    (20000 * part + sign(part) * abs(total)) // (2 * nullif(total, 0)) / 100 AS share_pct
FROM totals
