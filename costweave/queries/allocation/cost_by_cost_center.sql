WITH $export, $lines
SELECT cost_center, currency, count(*) AS line_count, sum(net)::DOUBLE AS net_cost
FROM lines GROUP BY ALL
