billing AS (SELECT * FROM billing_export)
