SELECT make_timestamp(epoch_us(usage_start_time))::DATE AS usage_date, service_id,
    service_description, sku_id, sku_description, project_id, project_name, currency,
    cost AS gross_cost, coalesce(credit_amount::DECIMAL(24, 6), 0)::DOUBLE AS total_credits,
    billing_account_id, usage_start_time + INTERVAL 86399 SECOND AS usage_end_time,
    usage_end_time AS export_time, 'regular' AS cost_type, unit AS pricing_unit,
    (credit_amount IS NOT NULL)::INT AS credit_count,
    concat_ws(',', 'env=' || environment, 'cost_center=' || cost_center,
        'managed_by=' || managed_by) AS labels_text,
    coalesce('environment=' || environment, '') AS project_labels_text
FROM flat_costs
