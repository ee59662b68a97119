WITH $export, $lines,
parts AS (
    SELECT usage_month, project_id, currency, sku_id, (sum(net) * 1000000)::HUGEINT AS part
    FROM lines GROUP BY ALL
),
ranked AS (
    SELECT *, sum(part) OVER bill AS total,
        row_number() OVER (bill ORDER BY part DESC, sku_id NULLS FIRST)::INT AS "position"
    FROM parts WINDOW bill AS (PARTITION BY usage_month, project_id, currency)
)
SELECT usage_month, project_id, currency, "position", sku_id, part / 1000000 AS net_cost,
    (20000 * part + sign(part) * abs(total)) // (2 * nullif(total, 0)) / 100 AS share_pct
FROM ranked WHERE "position" <= 3
