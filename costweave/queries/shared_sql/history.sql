history AS (
    SELECT *, sum(net_cost) OVER earlier AS past_total, count(net_cost) OVER earlier AS past_count
    FROM daily
    WINDOW earlier AS (
        PARTITION BY project_id, service_description
        ORDER BY usage_date NULLS FIRST, project_name NULLS FIRST, currency NULLS FIRST
        ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
