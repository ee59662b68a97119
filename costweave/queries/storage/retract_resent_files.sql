WITH $judged, $loaded,
originals AS (
    SELECT DISTINCT ON (content) file_name
    FROM (SELECT file_name, list(raw_line ORDER BY line_no) AS content, min(arrived_at) AS arrival
        FROM export_files GROUP BY file_name)
    ORDER BY content, arrival, file_name
),
stored AS (
    WITH billing AS (SELECT * FROM loaded), $lines, $daily, $history, $scored,
    removed AS (
        SELECT (usage_date, service_description, project_id, project_name, currency) AS subject,
            count(*) FILTER (file_name NOT IN (SELECT file_name FROM originals)) AS removed_lines
        FROM lines GROUP BY ALL
    )
    SELECT subject, removed_lines, net_cost AS net_cost_before, is_anomaly AS was_anomaly
    FROM scored JOIN removed ON subject IS NOT DISTINCT FROM
        (usage_date, service_description, project_id, project_name, currency)
),
billing AS (SELECT * FROM loaded SEMI JOIN originals USING (file_name)),
$lines, $daily, $history, $scored
SELECT usage_date, service_description, project_id, project_name, currency, net_cost,
    avg_cost_past_7_days, cost_difference, percentage_increase, is_anomaly, removed_lines,
    net_cost_before, was_anomaly
FROM scored JOIN stored ON subject IS NOT DISTINCT FROM
    (usage_date, service_description, project_id, project_name, currency)
