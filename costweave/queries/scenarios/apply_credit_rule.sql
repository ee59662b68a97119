WITH $export, $lines,
changed AS (
    SELECT *, if(environment = 'production' AND gross > 20, -round(gross * 0.1, 4), NULL) AS added
    FROM lines
)
SELECT usage_date, service_description, project_id, project_name, currency,
    round(sum(gross), 4)::DOUBLE AS total_gross_cost,
    round(sum(credit + coalesce(added, 0)), 4)::DOUBLE AS total_credits,
    round(sum(gross) + sum(credit + coalesce(added, 0)), 4)::DOUBLE AS net_cost,
    count(added) AS credited_lines, coalesce(sum(added), 0)::DOUBLE AS added_credits
FROM changed GROUP BY ALL
