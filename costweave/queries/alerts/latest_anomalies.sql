WITH $export, $lines, $daily, $history, $scored, $anomalies
SELECT * EXCLUDE (cost_difference, is_anomaly)
FROM anomalies WHERE is_anomaly
ORDER BY usage_date DESC NULLS LAST, cost_difference DESC, project_id NULLS FIRST,
    service_description NULLS FIRST, project_name NULLS FIRST, net_cost
LIMIT 5
