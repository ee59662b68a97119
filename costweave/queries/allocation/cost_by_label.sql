WITH $export, $lines,
numbered AS (SELECT row_number() OVER () AS line_id, * FROM lines),
tagged AS (SELECT DISTINCT line_id, project_id, currency, net, unnest(labels) AS tag FROM numbered)
SELECT tag.key AS label_key, tag.value AS label_value, currency, count(*) AS line_count,
    count(DISTINCT project_id) AS project_count, sum(net)::DOUBLE AS net_cost
FROM tagged WHERE tag.key IS NOT NULL GROUP BY ALL
