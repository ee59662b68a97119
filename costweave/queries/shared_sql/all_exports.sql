billing AS (
    SELECT *, 'a' AS export_table FROM billing_export
    UNION ALL BY NAME
    SELECT *, 'b' AS export_table FROM billing_export_b
)
