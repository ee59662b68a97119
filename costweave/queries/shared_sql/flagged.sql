flagged AS (
    SELECT usage_date, project_id, project_name, service_description, net_cost,
        avg_cost_past_7_days, percentage_increase,
        if(ratio_t > 20000, 'red', 'yellow') AS severity,
        if(ratio_t > 20000, 15158332, 15844367)::BIGINT AS color
    FROM scored WHERE is_anomaly
)
