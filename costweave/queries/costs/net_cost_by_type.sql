WITH $export, $lines
SELECT usage_month, cost_type, currency, round(sum(gross) + sum(credit), 4)::DOUBLE AS net_cost
FROM lines GROUP BY ALL
