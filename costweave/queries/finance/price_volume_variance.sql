WITH $export, $lines,
monthly AS (
    SELECT usage_month, sku_id, usage.unit AS unit, currency, (sum(gross) * 1000000)::HUGEINT AS g,
        sum((usage.amount::DECIMAL(27, 9) * 1000000000::DECIMAL(10, 0))::HUGEINT) AS u,
        fsum(usage.amount) AS usage_amount
    FROM lines
    WHERE cost_type = 'regular' AND usage_month IS NOT NULL AND sku_id IS NOT NULL
        AND cost IS NOT NULL AND usage.amount > 0
    GROUP BY ALL
),
paired AS (
    SELECT a.*, (a.u - b.u) * b.g AS volume, (a.g - b.g) * b.u - volume AS price,
        b.u * 10000 AS cent
    FROM monthly AS a LEFT JOIN monthly AS b
        ON a.usage_month = b.usage_month + INTERVAL 1 MONTH AND a.sku_id = b.sku_id
        AND a.unit IS NOT DISTINCT FROM b.unit AND a.currency IS NOT DISTINCT FROM b.currency
)
SELECT usage_month, sku_id, unit, currency, g / 1000000 AS gross_cost,
    usage_amount, gross_cost / usage_amount AS unit_price,
    (2 * volume + sign(volume) * cent) // (2 * cent) / 100 AS volume_effect,
    (2 * price + sign(price) * cent) // (2 * cent) / 100 AS price_effect
FROM paired
