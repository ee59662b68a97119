WITH RECURSIVE $export, $lines,
own AS (SELECT cost_center AS spender, currency, sum(net) AS net FROM lines GROUP BY 1, 2),
reached AS (
    SELECT DISTINCT spender, spender AS cost_center FROM own
    UNION
    SELECT spender, parent_cost_center FROM reached JOIN cost_centers USING (cost_center)
    WHERE parent_cost_center IS NOT NULL
)
SELECT cost_center, currency, sum(if(spender = cost_center, net, 0))::DOUBLE AS own_net,
    sum(net)::DOUBLE AS total_net, count(*) AS spending_centers
FROM reached JOIN own USING (spender) GROUP BY ALL
