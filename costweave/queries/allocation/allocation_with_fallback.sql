WITH $export, $lines,
candidates AS (
    SELECT usage_month, currency, net, [
        {center: lines.cost_center, source: 'line'},
        {center: [l.value FOR l IN project.labels IF l.key IN ('cost_center', 'cc')][1],
         source: 'project'},
        {center: projects.cost_center, source: 'registry'}] AS choices
    FROM lines LEFT JOIN projects USING (project_id)
),
chosen AS (SELECT *, [c FOR c IN choices IF c.center <> 'unallocated'][1] AS pick FROM candidates)
SELECT usage_month, currency, coalesce(pick.center, 'unallocated') AS cost_center,
    coalesce(pick.source, 'none') AS source, count(*) AS line_count, sum(net)::DOUBLE AS net_cost
FROM chosen GROUP BY ALL
