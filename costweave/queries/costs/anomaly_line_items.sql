WITH $all_exports, $lines, $daily, $history, $scored,
spikes AS (
    SELECT (usage_date, project_id, project_name, service_description) AS subject,
        max(percentage_increase) AS percentage_increase
    FROM scored WHERE is_anomaly GROUP BY ALL
)
SELECT usage_date, service_id, service_description, sku_id, sku_description, project_id,
    project_name, currency, cost AS gross_cost, credit::DOUBLE AS total_credits,
    billing_account_id, usage_start_time, export_time, cost_type, usage.amount AS usage_amount,
    environment, cost_center, percentage_increase
FROM lines JOIN spikes
    ON (usage_date, project_id, project_name, service_description) IS NOT DISTINCT FROM subject
