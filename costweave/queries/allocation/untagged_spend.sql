WITH $export, $lines, $allocation,
in_ticks AS (SELECT *, coalesce((net_cost * 10000)::HUGEINT, 0) AS t FROM allocation),
sums AS (
    SELECT project_id, sum(t) AS total,
        sum(if(environment = 'unallocated', t, 0)) AS no_environment,
        sum(if(cost_center = 'unallocated', t, 0)) AS no_center,
        sum(if(managed_by = 'manual', t, 0)) AS by_hand,
        sum(if('unallocated' IN (environment, cost_center) OR managed_by = 'manual', t, 0)) AS part
    FROM in_ticks GROUP BY ALL
)
SELECT project_id, total / 10000 AS net_cost, no_environment / 10000 AS no_environment_cost,
    no_center / 10000 AS no_cost_center_cost, by_hand / 10000 AS manual_cost,
    part / 10000 AS untagged_cost,
    (20000 * part + sign(part) * abs(total)) // (2 * nullif(total, 0)) / 100 AS untagged_pct
FROM sums
