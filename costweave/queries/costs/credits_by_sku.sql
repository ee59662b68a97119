WITH $export, $lines
SELECT sku_id, currency, count(*) AS line_count, count(*) FILTER (credit < 0) AS discounted_lines,
    sum(credit)::DOUBLE AS total_credits
FROM lines GROUP BY ALL
