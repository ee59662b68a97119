WITH $all_exports, $lines
SELECT usage_date, count(*) AS line_count, coalesce(sum(len(labels)), 0)::BIGINT AS label_count,
    coalesce(sum(len(credits)), 0)::BIGINT AS credit_count, min(usage_start_time) AS first_start,
    max(usage_start_time) AS last_start, round(sum(gross) + sum(credit), 4)::DOUBLE AS net_cost
FROM lines GROUP BY ALL
