WITH $export, $lines, $daily, $history, $scored
SELECT usage_date, service_description, project_id, project_name, currency,
    total_gross_cost::DOUBLE AS total_gross_cost, total_credits::DOUBLE AS total_credits, net_cost,
    cost_difference
FROM scored
