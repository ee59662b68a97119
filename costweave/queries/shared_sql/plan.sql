plan_days AS (
    SELECT *, DATE '2024-01-01' + unnest(range(91))::INT AS usage_date
    FROM (SELECT *, unnest((SELECT list(sku_rates) FROM sku_rates), recursive := true)
        FROM projects)
),
plan AS (
    SELECT usage_date, project_id, sku_id, project_name, environment, cost_center, service_id,
        service_description, sku_description, unit,
        round(base_cost::DECIMAL(24, 6)
            * CASE environment WHEN 'production' THEN 1.0 WHEN 'staging' THEN 0.4 ELSE 0.2 END
            * if(isodow(usage_date) > 5 AND environment IS DISTINCT FROM 'production', 0.5, 1.0),
            4) AS cost
    FROM plan_days
)
