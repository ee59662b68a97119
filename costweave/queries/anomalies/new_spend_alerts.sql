WITH $export, $lines, $daily, $history, $scored
SELECT usage_date, project_id, project_name, service_description, net_cost, avg_cost_past_7_days,
    CASE sign(mean_t) WHEN 0 THEN 'zero_baseline' WHEN -1 THEN 'negative_baseline'
        ELSE 'no_history' END AS reason
FROM scored
WHERE cost_t >= 200000 AND coalesce(mean_t, 0) <= 0
    AND usage_date > (SELECT min(usage_date) FROM daily)
