limits AS (
    SELECT project_id, budget_month, currency, amount::DECIMAL(24, 6) AS budget
    FROM budgets
    QUALIFY amount > 0 AND row_number() OVER (
        PARTITION BY project_id, budget_month, currency ORDER BY set_at DESC, budget_id DESC) = 1
)
