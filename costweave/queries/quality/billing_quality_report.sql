SELECT billing_account_id, count(*) AS line_count,
    count(*) - count(usage_start_time) AS no_start_time, count(*) - count(cost) AS no_cost,
    count(*) - count(currency) AS no_currency, count(*) - count(project.id) AS no_project,
    count(*) - count(service.description) AS no_service,
    count(*) FILTER (usage_end_time <= usage_start_time) AS bad_period,
    count(*) FILTER (cost < 0) AS negative_cost,
    count(*) FILTER (len([c FOR c IN credits IF coalesce(c.amount, 1) > 0]) > 0) AS odd_credit,
    count(project.id) FILTER (project.id NOT IN (SELECT project_id FROM projects))
        AS unknown_project,
    count(sku.id) FILTER (sku.id NOT IN (SELECT sku_id FROM sku_rates)) AS unknown_sku
FROM billing_export GROUP BY billing_account_id
