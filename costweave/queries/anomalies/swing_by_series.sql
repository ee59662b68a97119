WITH $export, $lines, $daily, $history, $scored
SELECT project_id, service_description, count(percentage_increase) AS scored_rows,
    min(percentage_increase) AS lowest_increase, max(percentage_increase) AS highest_increase
FROM scored GROUP BY ALL
