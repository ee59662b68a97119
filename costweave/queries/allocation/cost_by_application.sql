WITH $export, $lines,
tagged AS (
    SELECT *, coalesce([l.value FOR l IN labels IF l.key = 'app'][1], 'unallocated') AS app
    FROM lines
)
SELECT app, currency, count(*) AS line_count, sum(net)::DOUBLE AS net_cost
FROM tagged GROUP BY ALL
