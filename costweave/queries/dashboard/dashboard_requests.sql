WITH $export, $lines, $daily, $history, $scored,
asked AS (
    SELECT 'all' AS request, * FROM scored
    UNION ALL
    SELECT 'europe', * FROM scored WHERE currency IN ('EUR', 'GBP') AND usage_date >= '2024-01-01'
    UNION ALL
    SELECT 'network', * FROM scored
    WHERE service_description IN ('Network Transit', 'Edge Cache – Süd')
        AND usage_date BETWEEN '2023-12-15' AND '2024-02-15'
),
panels AS (
    SELECT request, currency, panel, if(panel = 'project', asked.project_id, NULL) AS project_id,
        if(panel = 'trend', asked.usage_date, NULL) AS usage_date,
        if(panel = 'trend', asked.service_description, NULL) AS service_description,
        sum(total_gross_cost)::DOUBLE AS total_gross_cost,
        sum(total_credits)::DOUBLE AS total_credits, sum(cost_t) AS net_t,
        count(*) FILTER (is_anomaly) AS anomaly_count
    FROM (SELECT *, unnest(['kpi', 'project', 'trend']) AS panel FROM asked) AS asked
    GROUP BY ALL
),
billed AS (SELECT *, sum(net_t) OVER (PARTITION BY request, currency, panel) AS bill FROM panels)
SELECT * EXCLUDE (net_t, anomaly_count, bill), net_t / 10000 AS net_cost,
    (20000 * net_t + sign(net_t) * abs(bill)) // (2 * nullif(bill, 0)) / 100 AS share_pct,
    anomaly_count
FROM billed
