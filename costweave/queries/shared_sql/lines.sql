lines AS (
    SELECT *,
        make_timestamp(epoch_us(usage_start_time))::DATE AS usage_date,
        date_trunc('month', usage_date)::DATE AS usage_month,
        service.id AS service_id, service.description AS service_description,
        sku.id AS sku_id, sku.description AS sku_description,
        project.id AS project_id, project.name AS project_name,
        coalesce([l.value FOR l IN labels IF l.key IN ('env', 'environment')][1], 'unallocated')
            AS environment,
        coalesce([l.value FOR l IN labels IF l.key IN ('cost_center', 'cc')][1], 'unallocated')
            AS cost_center,
        coalesce([l.value FOR l IN labels IF l.key = 'managed_by'][1], 'manual') AS managed_by,
        cost::DECIMAL(24, 6) AS gross,
        coalesce(list_sum([c.amount::DECIMAL(24, 6) FOR c IN credits]), 0)::DECIMAL(24, 6)
            AS credit,
        coalesce(gross, 0) + credit AS net
    FROM billing
)
