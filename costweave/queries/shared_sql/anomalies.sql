anomalies AS (
    SELECT usage_date, project_id, project_name, service_description, net_cost,
        avg_cost_past_7_days, cost_difference, percentage_increase, is_anomaly
    FROM scored
)
