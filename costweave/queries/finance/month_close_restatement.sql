WITH $export, $lines,
marked AS (
    SELECT *, coalesce(epoch_us(export_time)
        >= epoch_us(usage_month + INTERVAL 1 MONTH + INTERVAL 2 DAY), false) AS late
    FROM lines WHERE usage_date IS NOT NULL
)
SELECT billing_account_id, usage_month, currency, cost_type,
    sum(if(late, 0, net))::DOUBLE AS closed_net, sum(if(late, net, 0))::DOUBLE AS late_net,
    sum(net)::DOUBLE AS final_net, count(*) FILTER (late) AS late_lines
FROM marked GROUP BY ALL
