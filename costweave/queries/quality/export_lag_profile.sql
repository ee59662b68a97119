WITH lags AS (
    SELECT service.description AS service_description,
        floor((epoch_us(export_time) - epoch_us(usage_end_time)) / 1000000)::BIGINT AS delay
    FROM billing_export WHERE delay IS NOT NULL
),
ranked AS (
    SELECT *, 100 * count(*) OVER (PARTITION BY service_description ORDER BY delay) AS reached,
        count(*) OVER (PARTITION BY service_description) AS n
    FROM lags
)
SELECT service_description, count(*) AS line_count,
    min(delay) FILTER (reached >= 50 * n) AS p50_seconds,
    min(delay) FILTER (reached >= 95 * n) AS p95_seconds,
    min(delay) FILTER (reached >= 99 * n) AS p99_seconds,
    max(delay) AS max_seconds, count(*) FILTER (delay > 86400) AS late_lines
FROM ranked GROUP BY ALL
