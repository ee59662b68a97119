WITH $judged, $loaded,
billing AS (SELECT * FROM billing_export UNION ALL BY NAME SELECT * FROM loaded),
$lines
SELECT usage_date, service_description, project_id, project_name, currency,
    round(sum(gross), 4)::DOUBLE AS total_gross_cost,
    round(sum(credit), 4)::DOUBLE AS total_credits,
    round(sum(gross) + sum(credit), 4)::DOUBLE AS net_cost,
    CASE count(file_name) WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'updated' END
        AS change
FROM lines GROUP BY ALL
