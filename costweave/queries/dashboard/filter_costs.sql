WITH $export, $lines, $daily, $history, $scored, $anomalies
SELECT * FROM anomalies
WHERE usage_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
    AND service_description IN ('Compute Pool', 'Object Vault', 'Query Lakehouse')
