WITH $export, $lines
SELECT billing_account_id, usage_start_time, usage_end_time, export_time, usage_date, service_id,
    service_description, sku_id, sku_description, project_id, project_name, currency,
    cost AS gross_cost, credit::DOUBLE AS total_credits, usage.amount AS usage_amount,
    if(len(labels) = 0, '', array_to_string([concat(l.key, '=', l.value) FOR l IN labels], ','))
        AS labels_text
FROM lines
