WITH $export, $lines, $allocation,
spans AS (
    SELECT project_id, service_description,
        generate_series(min(usage_date), max(usage_date), INTERVAL 1 DAY) AS span,
        (coalesce(sum(net_cost) FILTER (isodow(usage_date) <= 5), 0) * 10000)::HUGEINT AS work_t,
        (coalesce(sum(net_cost) FILTER (isodow(usage_date) > 5), 0) * 10000)::HUGEINT AS rest_t
    FROM allocation WHERE usage_date IS NOT NULL AND environment IN ('development', 'staging')
    GROUP BY project_id, service_description
),
counted AS (
    SELECT *, len([d FOR d IN span IF isodow(d) <= 5]) AS work_n,
        len([d FOR d IN span IF isodow(d) > 5]) AS rest_n
    FROM spans WHERE len(span) >= 7
)
SELECT project_id, service_description,
    (2 * work_t + sign(work_t) * work_n) // (2 * work_n) / 10000 AS weekday_avg,
    (2 * rest_t + sign(rest_t) * rest_n) // (2 * rest_n) / 10000 AS weekend_avg,
    (greatest(2 * rest_t * work_n - work_t * rest_n, 0) + work_n) // (2 * work_n) / 10000
        AS excess_cost
FROM counted
