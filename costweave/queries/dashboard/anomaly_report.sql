WITH $export, $lines, $daily, $history, $scored, $anomalies
SELECT row_number() OVER (ORDER BY usage_date DESC NULLS LAST, cost_difference DESC NULLS LAST,
        project_id NULLS FIRST, service_description NULLS FIRST, project_name NULLS FIRST,
        net_cost NULLS FIRST, avg_cost_past_7_days NULLS FIRST) AS "position", *
FROM anomalies
