in_ticks AS (
    -- DuckDB divides decimals as doubles, so quotients are taken of whole numbers. For b > 0,
    -- (2 * a + sign(a) * b) // (2 * b) is a / b with halves rounded away from zero.
    SELECT *, (net_cost * 10000)::HUGEINT AS cost_t, (past_total * 10000)::HUGEINT AS total_t,
        cost_t * past_count - total_t AS gap_t,
        (2 * total_t + sign(total_t) * past_count) // (2 * nullif(past_count, 0)) AS mean_t,
        (2 * gap_t + sign(gap_t) * past_count) // (2 * nullif(past_count, 0)) AS rise_t,
        (20000 * rise_t + sign(rise_t) * abs(mean_t)) // (2 * nullif(mean_t, 0)) AS ratio_t
    FROM history
),
scored AS (
    SELECT * REPLACE (cost_t / 10000 AS net_cost),
        mean_t / 10000 AS avg_cost_past_7_days, rise_t / 10000 AS cost_difference,
        ratio_t / 100 AS percentage_increase,
        coalesce(mean_t > 0 AND rise_t >= mean_t AND rise_t >= 200000, false) AS is_anomaly
    FROM in_ticks
)
