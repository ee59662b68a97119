WITH $export, $lines, $limits,
spend AS (
    SELECT project_id, currency, date_trunc('month', today)::DATE AS budget_month,
        last_day(today) - today AS days_left,
        (sum(net) FILTER (usage_month = date_trunc('month', today)) * 1000000)::HUGEINT AS month_m,
        (sum(if(today - usage_date < 7, net, 0)) * 1000000)::HUGEINT AS week_m
    FROM (SELECT *, max(usage_date) OVER () AS today FROM lines)
    GROUP BY project_id, currency, today
),
projected AS (
    SELECT *, 7 * month_m + days_left * week_m AS sevenfold,
        (2 * sevenfold + sign(sevenfold) * 70000) // 140000 AS cents
    FROM spend WHERE month_m IS NOT NULL
)
SELECT project_id, currency, month_m / 1000000 AS month_to_date, week_m / 1000000 AS last_week_net,
    cents / 100 AS projected, budget::DOUBLE AS budget,
    coalesce(cents * 10000 > (limits.budget * 1000000)::HUGEINT, false) AS overrun
FROM projected LEFT JOIN limits USING (project_id, budget_month, currency)
