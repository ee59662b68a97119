WITH $export, $lines,
team_days AS (
    SELECT usage_date, cost_center, environment, currency,
        round(sum(gross) + sum(credit), 4) AS net_cost
    FROM lines WHERE usage_date IS NOT NULL GROUP BY ALL
),
history AS (
    SELECT *, sum(net_cost) OVER earlier AS past_total, count(net_cost) OVER earlier AS past_count
    FROM team_days
    WINDOW earlier AS (PARTITION BY cost_center, environment, currency ORDER BY usage_date
        ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
),
$scored
SELECT usage_date, cost_center, environment, currency, net_cost, avg_cost_past_7_days,
    cost_difference, percentage_increase, is_anomaly
FROM scored
