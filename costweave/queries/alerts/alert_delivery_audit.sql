WITH $export, $lines, $daily, $history, $scored, $flagged,
sent AS (
    SELECT usage_date, project_id, service_description, count(*) AS attempts,
        count(*) FILTER (http_status IN (200, 204)) AS deliveries,
        min(run_ts) FILTER (http_status IN (200, 204)) AS first_delivered_at
    FROM alert_log GROUP BY ALL
)
SELECT *, (make_timestamp(epoch_us(first_delivered_at))::DATE - usage_date)::INT AS delay_days,
    EXISTS (SELECT 1 FROM flagged AS f
        WHERE sent.usage_date IS NOT DISTINCT FROM f.usage_date
            AND sent.project_id IS NOT DISTINCT FROM f.project_id
            AND sent.service_description IS NOT DISTINCT FROM f.service_description) AS flagged_now
FROM sent
