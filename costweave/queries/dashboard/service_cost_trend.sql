WITH $export, $lines, $daily,
grains AS (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM daily)
SELECT grain, date_trunc(grain, usage_date)::DATE AS period_start, service_description, currency,
    sum(net_cost)::DOUBLE AS net_cost
FROM grains GROUP BY ALL
