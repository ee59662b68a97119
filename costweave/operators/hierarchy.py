"""Roll up spend through the cost centre hierarchy.

Uses pointer doubling: hop table k maps each centre to its ancestor 2**k levels up, so a hierarchy
of depth d needs about log2(d) joins, and no table has more than one row per centre and currency.
Parent links are entered manually and may form cycles, which are detected while building the hop
tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costweave.functions.columns import coalesce_zero
from costweave.operators.lines import net_totals
from costweave.sources.workspace import checkpoint_rows

_KEYS = ("cost_center", "currency")
_ROLLUP_MEASURES = ("total_net", "spending_centers")


def _double_hop(hop_table: DataFrame) -> DataFrame:
    """Self-join a hop table to double its distance, dropping centres with no ancestor that far up.

    `least` is the minimum name visited during a hop. If both hops have the same minimum, the path
    has revisited that node and entered a cycle. `cycle` stores that name as the cycle ID.
    """
    first_hop = hop_table.alias("near")
    second_hop = hop_table.alias("far")
    cycle_id = F.when(F.col("near.least") == F.col("far.least"), F.col("near.least"))
    return first_hop.join(
        second_hop, F.col("near.target") == F.col("far.cost_center")
    ).select(
        "near.cost_center",
        "far.target",
        F.least("near.least", "far.least").alias("least"),
        F.coalesce("near.cycle", "far.cycle", cycle_id).alias("cycle"),
    )


def _build_hop_tables(cost_centers: DataFrame) -> list[DataFrame]:
    """Build hop tables for 1, 2, 4, ... levels until every path reaches a root or a cycle."""
    hop_tables = [
        cost_centers.filter(F.col("parent_cost_center").isNotNull()).select(
            "cost_center",
            F.col("parent_cost_center").alias("target"),
            F.col("parent_cost_center").alias("least"),
            F.lit(None).cast("string").alias("cycle"),
        )
    ]
    while not hop_tables[-1].filter(F.col("cycle").isNull()).isEmpty():
        hop_tables.append(checkpoint_rows(_double_hop(hop_tables[-1])))
    return hop_tables


def _sum_measures(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in _ROLLUP_MEASURES]
    )


def _propagate_to_ancestors(totals: DataFrame, hop_table: DataFrame) -> DataFrame:
    """Keep each centre's total and add it to its target ancestor's, doubling the levels covered."""
    self_and_ancestor = F.explode(F.array("cost_center", "target")).alias("cost_center")
    contributions = totals.join(hop_table, "cost_center", "left").select(
        self_and_ancestor, "currency", *_ROLLUP_MEASURES
    )
    return _sum_measures(contributions.filter(F.col("cost_center").isNotNull()), *_KEYS)


def cost_center_rollup(billing: DataFrame, cost_centers: DataFrame) -> DataFrame:
    """Return each cost centre's direct spend and its total including descendants at any depth."""
    direct_costs = checkpoint_rows(
        net_totals(billing, *_KEYS).select(
            *_KEYS,
            F.col("net_cost").alias("total_net"),
            F.lit(1).cast("long").alias("spending_centers"),
        )
    )
    *hop_tables, cycle_hops = _build_hop_tables(cost_centers)
    totals = direct_costs
    for hop_table in hop_tables:
        totals = _propagate_to_ancestors(totals, hop_table)

    # Cycle members are mutual ancestors, so each gets all spend reaching the cycle, counted once.
    cycle_members = cycle_hops.select(
        F.col("target").alias("cost_center"), "cycle"
    ).distinct()
    cycle_totals = _sum_measures(
        direct_costs.join(cycle_hops, "cost_center"), "cycle", "currency"
    )
    return (
        totals.join(cycle_members, "cost_center", "left_anti")
        .unionByName(cycle_members.join(cycle_totals, "cycle").drop("cycle"))
        .unionByName(
            direct_costs.select(*_KEYS, F.col("total_net").alias("own_net")),
            allowMissingColumns=True,
        )
        .groupBy(*_KEYS)
        .agg(
            *[
                coalesce_zero(F.sum(name)).alias(name)
                for name in ("own_net", *_ROLLUP_MEASURES)
            ]
        )
    )
