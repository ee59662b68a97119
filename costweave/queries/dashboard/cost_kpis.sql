WITH $export, $lines, $daily
SELECT currency, sum(total_gross_cost)::DOUBLE AS total_gross_cost,
    sum(total_credits)::DOUBLE AS total_credits, sum(net_cost)::DOUBLE AS net_cost
FROM daily GROUP BY ALL
