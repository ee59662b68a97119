WITH $export, $lines,
billed AS (
    SELECT {'account': billing_account_id, 'sku': sku_id, 'currency': currency} AS item, usage_date,
        sum(gross) AS cost,
        sum(list_sum([c.amount::DECIMAL(24, 6) FOR c IN credits IF c.type = 'COMMITTED_USE']))
            AS earned
    FROM lines WHERE cost_type = 'regular' AND usage_date IS NOT NULL GROUP BY ALL
),
pledges AS (
    SELECT {'account': billing_account_id, 'sku': sku_id, 'currency': currency} AS item, *
    FROM commitments WHERE billing_account_id || sku_id || currency IS NOT NULL
),
items AS (
    SELECT item, min(usage_date) AS first_day, max(usage_date) - min(usage_date) + 1 AS n,
        coalesce(sum(earned), 0) AS earned,
        coalesce((SELECT max(discount) FROM pledges WHERE item = billed.item AND discount < 1), 0.2)
            AS discount
    FROM billed GROUP BY item
),
in_force AS (
    SELECT item, (greatest(cost, 0) * 1000000)::HUGEINT AS used,
        (SELECT coalesce(sum(daily_amount::DECIMAL(24, 6)) * 1000000, 0)::HUGEINT FROM pledges
            WHERE item = calendar.item AND daily_amount > 0 AND start_date <= calendar.usage_date
                AND coalesce(end_date >= calendar.usage_date, true)) AS pledged
    FROM (SELECT item, first_day + unnest(range(n))::INT AS usage_date FROM items) AS calendar
    LEFT JOIN billed USING (item, usage_date)
),
days AS (SELECT *, greatest(used - pledged, 0) AS uncovered FROM in_force),
levels AS (
    SELECT item, max(used) AS level FROM days JOIN items USING (item)
    WHERE 2 * (SELECT count(*) FROM days AS d WHERE d.item = days.item AND d.used >= days.used) >= n
    GROUP BY item
),
gains AS (
    -- The gain is linear between the days' uncovered amounts, so its peak is at one of them or at 0.
    SELECT item, extra,
        sum(least(uncovered, extra) * 10000 - extra * ((1 - discount) * 10000)::BIGINT) AS gain
    FROM (SELECT item, uncovered AS extra FROM days UNION SELECT item, 0 FROM items)
    JOIN days USING (item) JOIN items USING (item)
    GROUP BY ALL
),
best AS (SELECT DISTINCT ON (item) * FROM gains ORDER BY item, gain DESC, extra)
SELECT item.account AS billing_account_id, item.sku AS sku_id, item.currency,
    level / 1e6 AS steady_level, sum(least(used, level)) / 1e6 AS steady_cost,
    sum(least(used, level, pledged)) / 1e6 AS covered_cost,
    100 * sum(least(used, level, pledged)) / nullif(sum(least(used, level)), 0) AS coverage_pct,
    earned::DOUBLE AS commitment_credits, discount, extra / 1e6 AS extra_amount,
    gain / 1e10 AS extra_saving
FROM days JOIN items USING (item) JOIN levels USING (item) JOIN best USING (item)
GROUP BY ALL
