WITH $export, $lines, $limits,
to_date AS (
    SELECT project_id, usage_month AS budget_month, currency, usage_date,
        sum(net) OVER (PARTITION BY project_id, usage_month, currency ORDER BY usage_date) AS so_far
    FROM lines
),
thresholds AS (SELECT *, unnest([50, 90, 100]) AS threshold_pct FROM limits)
SELECT project_id, budget_month, currency, threshold_pct, budget::DOUBLE AS budget,
    min(usage_date) AS crossed_on, arg_min(so_far, usage_date)::DOUBLE AS spent
FROM thresholds JOIN to_date USING (project_id, budget_month, currency)
WHERE so_far * 100 >= thresholds.budget * threshold_pct GROUP BY ALL
