pooled AS (
    SELECT usage_date, project_id, service_description, currency, sum(net_cost) AS net_cost,
        dense_rank() OVER (ORDER BY project_id, service_description, currency) AS series
    FROM daily WHERE usage_date IS NOT NULL
    GROUP BY usage_date, project_id, service_description, currency
)
