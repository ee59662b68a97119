documents_in_files AS (
    SELECT *,
        CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{')
            THEN raw_line END::JSON AS doc
    FROM export_files WHERE regexp_matches(raw_line, '\S')
),
judged AS (
    SELECT *, CASE
        WHEN doc IS NULL THEN 'not_an_object'
        WHEN len([t FOR t IN json_type(doc, ['$.cost', '$.usage.amount'])
                    || json_type(doc, '$.credits[*].amount')
                IF t NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')])
            + len([t FOR t IN json_type(doc, ['$.service', '$.sku', '$.project', '$.usage'])
                    || json_type(doc, '$.labels[*]') || json_type(doc, '$.credits[*]')
                    || json_type(doc, '$.project.labels[*]')
                IF t NOT IN ('NULL', 'OBJECT')])
            + len([t FOR t IN json_type(doc, ['$.labels', '$.credits', '$.project.labels'])
                IF t NOT IN ('NULL', 'ARRAY')])
            + len([t FOR t IN json_extract_string(
                    doc, ['$.usage_start_time', '$.usage_end_time', '$.export_time'])
                IF t IS NOT NULL AND (NOT regexp_matches(t, '^\d{4}-\d\d-\d\d')
                    OR try_cast(t AS TIMESTAMPTZ) IS NULL)]) > 0
        THEN 'wrong_value' END AS reason
    FROM documents_in_files
)
