WITH $export, $lines, $daily, $pooled,
points AS (SELECT *, (net_cost * 1000000)::BIGINT AS m FROM pooled WHERE net_cost IS NOT NULL),
with_past AS (
    SELECT *, (SELECT list(earlier.m) FROM points AS earlier
        WHERE earlier.series = points.series
            AND points.usage_date - earlier.usage_date IN (7, 14, 21, 28, 35, 42)) AS past
    FROM points
),
centred AS (SELECT *, if(len(past) >= 3, list_median(past), NULL) AS middle FROM with_past),
measured AS (SELECT *, list_median([abs(x - middle) FOR x IN past]) AS distance FROM centred)
SELECT usage_date, project_id, service_description, currency, net_cost::DOUBLE AS net_cost,
    middle / 1000000 AS baseline, distance / 1000000 AS spread,
    coalesce(m - middle >= greatest(20000000, abs(middle), 5 * distance), false) AS is_anomaly
FROM measured
