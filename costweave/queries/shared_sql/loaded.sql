loaded AS (
    SELECT file_name, unnest(json_transform(doc, '{
        "service": {"id": "VARCHAR", "description": "VARCHAR"},
        "sku": {"id": "VARCHAR", "description": "VARCHAR"},
        "usage_start_time": "TIMESTAMPTZ",
        "project": {"id": "VARCHAR", "name": "VARCHAR",
                    "labels": [{"key": "VARCHAR", "value": "VARCHAR"}]},
        "labels": [{"key": "VARCHAR", "value": "VARCHAR"}],
        "cost": "DOUBLE", "currency": "VARCHAR",
        "credits": [{"name": "VARCHAR", "type": "VARCHAR", "amount": "DOUBLE",
                     "full_name": "VARCHAR"}]}'))
    FROM judged
    WHERE file_name NOT IN (SELECT file_name FROM judged WHERE reason IS NOT NULL)
)
