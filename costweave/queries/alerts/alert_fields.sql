WITH $export, $lines, $daily, $history, $scored, $flagged
SELECT *, coalesce(usage_date::VARCHAR, 'None') AS date_text,
    '`' || coalesce(project_id, 'None') || '`' AS project_text,
    service_description AS service_text,
    '**$$' || round(net_cost::DECIMAL(24, 4), 2) || ' USD**' AS cost_text,
    '$$' || round(avg_cost_past_7_days::DECIMAL(24, 4), 2) || ' USD' AS baseline_text,
    '**+' || round(percentage_increase::DECIMAL(24, 2), 1) || '%**' AS increase_text
FROM flagged
