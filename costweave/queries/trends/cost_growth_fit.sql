WITH $export, $lines, $daily, $pooled,
points AS (
    SELECT *, (usage_date - max(usage_date) OVER (PARTITION BY series))::HUGEINT AS x,
        (net_cost * 10000)::HUGEINT AS y
    FROM pooled WHERE net_cost IS NOT NULL
),
sums AS (
    SELECT project_id, service_description, currency, count(*) AS n,
        n * sum(x * x) - sum(x) * sum(x) AS xx, n * sum(x * y) - sum(x) * sum(y) AS xy,
        n * sum(y * y) - sum(y) * sum(y) AS yy, sum(y) * sum(x * x) - sum(x) * sum(x * y) AS at_zero
    FROM points GROUP BY project_id, service_description, currency HAVING n >= 14
)
SELECT project_id, service_description, currency, n::INT AS day_count,
    (2 * xy + sign(xy) * xx) // (2 * xx) / 10000 AS slope_per_day,
    (2 * at_zero + sign(at_zero) * xx) // (2 * xx) / 10000 AS fitted_last,
    round((xy / xx * xy / nullif(yy, 0))::DECIMAL(18, 12), 4)::DOUBLE AS r_squared
FROM sums
