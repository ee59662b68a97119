WITH $export, $lines,
with_gross AS (
    SELECT *, (coalesce(sum(gross)
        OVER (PARTITION BY usage_month, currency, service_description), 0)
        * 1000000)::HUGEINT AS total
    FROM lines
),
per_type AS (
    SELECT usage_month, currency, service_description, entry.type AS credit_type, total,
        count(*) AS credit_count, (sum(entry.amount::DECIMAL(24, 6)) * 1000000)::HUGEINT AS part
    FROM (SELECT *, unnest(credits) AS entry FROM with_gross)
    WHERE entry.amount IS NOT NULL GROUP BY ALL
)
SELECT usage_month, currency, service_description, credit_type, credit_count,
    part / 1000000 AS credit_amount, total / 1000000 AS gross_cost,
    (-20000 * part - sign(part) * abs(total)) // (2 * nullif(total, 0)) / 100 AS discount_pct
FROM per_type
