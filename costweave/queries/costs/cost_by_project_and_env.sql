WITH $export, $lines, $allocation
SELECT * REPLACE (gross_cost::DOUBLE AS gross_cost, total_credits::DOUBLE AS total_credits,
    net_cost::DOUBLE AS net_cost)
FROM allocation
