WITH $export, $lines, $daily, $allocation,
grains AS (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM daily),
panel_rows AS (
    SELECT 'cost_kpis' AS name, sum(net_cost) AS net FROM daily GROUP BY currency
    UNION ALL SELECT 'project_cost_share', sum(net_cost) FROM daily GROUP BY currency, project_id
    UNION ALL SELECT 'cost_showback', sum(net_cost) FROM allocation
        GROUP BY cost_center, environment
    UNION ALL SELECT 'service_cost_trend', sum(net_cost) FROM grains
        GROUP BY grain, date_trunc(grain, usage_date), service_description, currency
    UNION ALL SELECT 'anomaly_report', net_cost FROM daily
),
panels AS (
    SELECT unnest(['cost_kpis', 'project_cost_share', 'cost_showback', 'service_cost_trend',
        'anomaly_report']) AS panel
)
SELECT panel, count(name) AS row_count, sum(net)::DOUBLE AS net_cost
FROM panels LEFT JOIN panel_rows ON name = panel GROUP BY ALL
