view_totals AS (
    SELECT 'v_daily_cost_by_service' AS view_name, usage_date, count(*) AS row_count,
        sum(net_cost)::DOUBLE AS net_cost, NULL::BIGINT AS anomaly_count
    FROM daily GROUP BY usage_date
    UNION ALL
    SELECT 'v_cost_by_project_and_env', usage_date, count(*), sum(net_cost)::DOUBLE, NULL
    FROM allocation GROUP BY usage_date
    UNION ALL
    SELECT 'v_cost_anomalies_detection', usage_date, count(*), sum(cost_t) / 10000,
        count(*) FILTER (is_anomaly)
    FROM scored GROUP BY usage_date
)
