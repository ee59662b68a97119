WITH $export, $lines,
periods AS (
    SELECT usage_date, billing_account_id, service_description, currency,
        (net * 1000000)::HUGEINT AS m, epoch_us(usage_start_time) AS t0,
        epoch_us(usage_end_time) AS t1
    FROM lines
),
days AS (SELECT *, unnest(range(epoch_us(usage_date), t1, 86400000000)) AS d0 FROM periods
    WHERE t1 > t0),
pieces AS (
    SELECT make_timestamp(d0)::DATE AS usage_date, billing_account_id, service_description,
        currency,
        (2 * m * (least(d0 + 86400000000, t1) - t0) + sign(m) * (t1 - t0)) // (2 * (t1 - t0))
        - (2 * m * (greatest(d0, t0) - t0) + sign(m) * (t1 - t0)) // (2 * (t1 - t0)) AS m
    FROM days
    UNION ALL
    SELECT * EXCLUDE (t0, t1) FROM periods WHERE (t1 > t0) IS NOT TRUE
)
SELECT usage_date, billing_account_id, service_description, currency, count(*) AS piece_count,
    sum(m) / 1000000 AS net_cost
FROM pieces GROUP BY ALL
