WITH $export, $lines, $plan,
sides AS (
    SELECT date_trunc('month', usage_date)::DATE AS usage_month, project_id, service_id,
        cost AS planned, 'plan' AS side
    FROM plan
    UNION ALL BY NAME
    SELECT usage_month, project_id, service_id, gross AS actual, 'bill' AS side
    FROM lines WHERE currency = 'USD' AND usage_date BETWEEN '2024-01-01' AND '2024-03-31'
),
sums AS (
    SELECT usage_month, project_id, service_id, coalesce(sum(planned), 0) AS p,
        coalesce(sum(actual), 0) AS a, bool_or(side = 'plan') AS in_plan,
        bool_or(side = 'bill') AS in_bill
    FROM sides GROUP BY ALL
)
SELECT usage_month, project_id, service_id, p::DOUBLE AS planned_cost, a::DOUBLE AS actual_cost,
    (a - p)::DOUBLE AS variance,
    CASE WHEN NOT in_plan THEN 'unplanned' WHEN NOT in_bill THEN 'unused' WHEN a > p THEN 'over'
        ELSE 'within' END AS status
FROM sums
