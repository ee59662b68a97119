WITH $export, $lines,
day_names AS (
    SELECT project_id, usage_date, project_name
    FROM lines WHERE project_id IS NOT NULL AND project_name IS NOT NULL AND usage_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY project_id, usage_date
        ORDER BY usage_start_time DESC, project_name DESC) = 1
),
renames AS (
    SELECT * FROM day_names
    QUALIFY project_name
        IS DISTINCT FROM lag(project_name) OVER (PARTITION BY project_id ORDER BY usage_date)
)
SELECT project_id, row_number() OVER by_day::INT AS version, project_name, usage_date AS valid_from,
    lead(usage_date) OVER by_day AS valid_to
FROM renames WINDOW by_day AS (PARTITION BY project_id ORDER BY usage_date)
