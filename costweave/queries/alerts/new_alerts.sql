WITH $export, $lines, $daily, $history, $scored, $flagged
SELECT * FROM flagged AS f
WHERE NOT EXISTS (SELECT 1 FROM alert_log AS sent
    WHERE http_status IN (200, 204) AND sent.usage_date IS NOT DISTINCT FROM f.usage_date
        AND sent.project_id IS NOT DISTINCT FROM f.project_id
        AND sent.service_description IS NOT DISTINCT FROM f.service_description)
