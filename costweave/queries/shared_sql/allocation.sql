allocation AS (
    SELECT usage_date, project_id, project_name, service_description,
        environment, cost_center, managed_by,
        round(sum(gross), 4) AS gross_cost, round(sum(credit), 4) AS total_credits,
        round(sum(gross) + sum(credit), 4) AS net_cost
    FROM lines GROUP BY ALL
)
