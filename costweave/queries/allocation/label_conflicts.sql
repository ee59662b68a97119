WITH per_dimension AS (
    SELECT project.id AS project_id, labels, project.labels AS project_labels,
        unnest(['environment', 'cost_center']) AS dimension,
        unnest([['env', 'environment'], ['cost_center', 'cc']]) AS names
    FROM billing_export
),
matched AS (
    SELECT project_id, dimension,
        [l.value FOR l IN labels IF list_contains(names, l.key)] AS own,
        [l.value FOR l IN project_labels IF list_contains(names, l.key)] AS inherited,
        [l.key FOR l IN labels IF list_contains(names, lower(trim(l.key, ' ')))] AS loose
    FROM per_dimension
)
SELECT project_id, dimension, count(*) AS line_count,
    count(*) FILTER (list_unique(own) > 1) AS conflicting,
    count(*) FILTER (own[1] IS NULL AND list_unique(own) > 0) AS masked,
    count(*) FILTER (len(own) = 0 AND len(loose) > 0) AS misspelt,
    count(*) FILTER (own[1] <> inherited[1]) AS against_project
FROM matched GROUP BY ALL
