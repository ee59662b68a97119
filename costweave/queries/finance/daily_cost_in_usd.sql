WITH $export, $lines, $daily,
looked_up AS (
    SELECT *, (SELECT {on_date: rate_date, rate: usd_per_unit} FROM exchange_rates AS r
        WHERE r.currency = daily.currency AND r.currency <> 'USD' AND usd_per_unit > 0
            AND rate_date <= usage_date
        ORDER BY rate_date DESC, published_at DESC, usd_per_unit DESC LIMIT 1) AS found
    FROM daily
)
SELECT usage_date, service_description, project_id, project_name, currency,
    net_cost::DOUBLE AS net_cost, found.on_date AS rate_date,
    if(currency = 'USD', 1, found.rate) AS usd_per_unit,
    round(looked_up.net_cost::DECIMAL(20, 4) * usd_per_unit::DECIMAL(18, 6), 4)::DOUBLE
        AS net_cost_usd
FROM looked_up
