WITH $export, $lines, $daily, $history, $scored
SELECT project_id, service_description, count(*) AS row_count,
    count(*) FILTER (is_anomaly) AS flagged_rows,
    max(usage_date) FILTER (is_anomaly) AS last_flagged_on
FROM scored GROUP BY ALL
