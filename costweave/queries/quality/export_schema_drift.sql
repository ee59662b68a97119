WITH $judged,
paths AS (
    SELECT file_name, arrived_at, unnest(list_distinct(flatten([
        [k FOR k IN json_keys(doc) IF k NOT IN ('billing_account_id', 'service', 'sku',
            'usage_start_time', 'usage_end_time', 'project', 'labels', 'cost', 'currency', 'usage',
            'credits', 'export_time', 'cost_type')],
        ['service.' || k FOR k IN json_keys(doc, 'service') IF k NOT IN ('id', 'description')],
        ['sku.' || k FOR k IN json_keys(doc, 'sku') IF k NOT IN ('id', 'description')],
        ['project.' || k FOR k IN json_keys(doc, 'project') IF k NOT IN ('id', 'name', 'labels')],
        ['usage.' || k FOR k IN json_keys(doc, 'usage')
            IF k NOT IN ('amount', 'unit', 'pricing_unit')]]))) AS field_path
    FROM judged
)
SELECT field_path, count(*) AS line_count, count(DISTINCT file_name) AS file_count,
    min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM paths GROUP BY ALL
