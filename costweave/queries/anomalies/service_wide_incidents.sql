WITH $export, $lines, $daily, $history, $scored
SELECT usage_date, service_description, count(DISTINCT project_id) AS active_projects,
    count(DISTINCT project_id) FILTER (is_anomaly) AS flagged_projects,
    sum(rise_t) FILTER (is_anomaly) / 10000 AS excess_cost,
    flagged_projects >= 3 AND 4 * flagged_projects >= active_projects AS is_incident
FROM scored
WHERE usage_date IS NOT NULL AND project_id IS NOT NULL AND service_description IS NOT NULL
GROUP BY usage_date, service_description HAVING flagged_projects > 0
