WITH $export, $lines
SELECT currency, grouping(usage_month, environment, service_description)::INT AS rolled_up,
    usage_month, environment, service_description, count(*) AS line_count,
    count(DISTINCT project_id) AS project_count, sum(net)::DOUBLE AS net_cost
FROM lines GROUP BY currency, CUBE (usage_month, environment, service_description)
