WITH $export, $lines,
days AS (
    SELECT project_id, sku_id, currency, usage_date, coalesce(sum(gross), 0) AS spent
    FROM lines
    WHERE usage_date IS NOT NULL AND project_id IS NOT NULL AND sku_id IS NOT NULL
        AND environment IN ('development', 'staging')
    GROUP BY ALL
),
marked AS (
    SELECT a.*, max(if(abs(a.spent - b.spent) * 100 <= b.spent, NULL, a.usage_date)) OVER (
        PARTITION BY a.project_id, a.sku_id, a.currency ORDER BY a.usage_date) AS start_date
    FROM days AS a LEFT JOIN days AS b
        ON a.project_id = b.project_id AND a.sku_id = b.sku_id
        AND a.currency IS NOT DISTINCT FROM b.currency AND a.usage_date = b.usage_date + 1
    WHERE a.spent > 0
)
SELECT project_id, sku_id, currency, start_date, max(usage_date) AS end_date,
    count(*)::INT AS day_count, sum(spent)::DOUBLE AS gross_cost
FROM marked GROUP BY ALL HAVING count(*) >= 14
