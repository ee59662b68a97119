WITH $export, $lines
SELECT usage_date, count(*) AS line_count, min(usage_start_time) AS first_start,
    max(usage_start_time) AS last_start
FROM lines GROUP BY ALL
