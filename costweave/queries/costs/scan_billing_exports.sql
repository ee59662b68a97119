WITH $all_exports, $lines
SELECT billing_account_id, usage_date, count(*) AS line_count,
    count(DISTINCT export_table) AS table_count,
    round(sum(gross), 4)::DOUBLE AS total_gross_cost,
    round(sum(credit), 4)::DOUBLE AS total_credits,
    round(sum(gross) + sum(credit), 4)::DOUBLE AS net_cost
FROM lines GROUP BY ALL
