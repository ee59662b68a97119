WITH $export, $lines,
direct AS (
    SELECT usage_month, currency, cost_center, round(sum(net) * 100)::HUGEINT AS cents
    FROM lines GROUP BY ALL
),
weighted AS (SELECT *, if(cost_center <> 'unallocated' AND cents > 0, cents, 0) AS w FROM direct),
pooled AS (
    SELECT *, sum(if(cost_center = 'unallocated', cents, 0)) OVER bill AS pool,
        nullif(sum(w) OVER bill, 0) AS total
    FROM weighted WINDOW bill AS (PARTITION BY usage_month, currency)
),
cut AS (SELECT *, abs(pool) * w // total AS whole, abs(pool) * w % total AS rest FROM pooled),
shared AS (
    SELECT *, CASE
        WHEN total IS NULL THEN 0
        WHEN cost_center = 'unallocated' THEN -cents
        ELSE sign(pool) * (whole + (row_number() OVER (bill ORDER BY rest DESC, cost_center)
            <= abs(pool) - sum(whole) OVER bill)::INT) END AS portion
    FROM cut WINDOW bill AS (PARTITION BY usage_month, currency)
)
SELECT usage_month, currency, cost_center, cents::BIGINT AS direct_cents,
    portion::BIGINT AS shared_cents, (cents + portion)::BIGINT AS charged_cents
FROM shared
