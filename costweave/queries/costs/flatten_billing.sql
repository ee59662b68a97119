WITH $export, $lines
SELECT usage_date, service_id, service_description, sku_id, sku_description, project_id,
    project_name, currency, cost AS gross_cost, credit::DOUBLE AS total_credits
FROM lines
