WITH $export, $lines, $daily,
real_history AS (WITH $history SELECT *, unnest([2, 3, 5, 12]) AS factor FROM history),
history AS (SELECT * REPLACE (net_cost * factor AS net_cost) FROM real_history WHERE net_cost > 0),
$scored
SELECT factor, service_description, count(*) AS trials, count(*) FILTER (is_anomaly) AS caught,
    count(*) FILTER (coalesce(mean_t, 0) <= 0) AS missed_no_baseline,
    count(*) FILTER (mean_t > 0 AND NOT is_anomaly) AS missed_too_small
FROM scored GROUP BY ALL
