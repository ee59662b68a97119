daily AS (
    SELECT usage_date, service_description, project_id, project_name, currency,
        round(sum(gross), 4) AS total_gross_cost, round(sum(credit), 4) AS total_credits,
        round(sum(gross) + sum(credit), 4) AS net_cost
    FROM lines GROUP BY ALL
)
