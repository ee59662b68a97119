WITH $export, $lines, $daily
SELECT row_number() OVER (ORDER BY usage_date DESC NULLS LAST, daily.net_cost DESC NULLS LAST,
        service_description NULLS FIRST, project_id NULLS FIRST, project_name NULLS FIRST,
        currency NULLS FIRST) AS "position",
    usage_date, service_description, project_id, project_name, currency,
    COLUMNS('total_|net_')::DOUBLE
FROM daily
