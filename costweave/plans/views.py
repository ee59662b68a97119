"""Publish the three cost views for dashboards and ad-hoc SQL."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from costweave.functions.labels import (
    COST_CENTER_KEYS,
    ENVIRONMENT_KEYS,
    MANAGED_BY_KEYS,
    MANUAL,
    UNALLOCATED,
)
from costweave.functions.money import sum_money_sql
from costweave.functions.spikes import DEFAULT_RULE, SpikeRule
from costweave.operators.anomalies import BASELINE, SUBJECT_COLUMNS, cost_anomalies
from costweave.operators.costs import (
    ALLOCATION_KEYS,
    SERIES_COST,
    cost_by_project_and_env,
    daily_cost_by_service,
)
from costweave.schema import DAILY_KEYS, SERIES_KEYS, SERIES_ORDER
from costweave.sources.catalog import full_name, publish_view
from costweave.sources.export_family import export_family_sql

LINES_VIEW = "billing_lines"
DAILY_VIEW = "v_daily_cost_by_service"
ALLOCATION_VIEW = "v_cost_by_project_and_env"
ANOMALY_VIEW = "v_cost_anomalies_detection"
VIEW_NAMES = (DAILY_VIEW, ALLOCATION_VIEW, ANOMALY_VIEW)


def register_session_views(
    billing: DataFrame, prefix: str = "", rule: SpikeRule = DEFAULT_RULE
) -> None:
    """Register temporary cost views over any billing DataFrame, e.g. for what-if analysis."""
    daily_costs = daily_cost_by_service(billing)
    views = (
        daily_costs,
        cost_by_project_and_env(billing),
        cost_anomalies(daily_costs, rule),
    )
    for name, view in zip(VIEW_NAMES, views, strict=True):
        view.createOrReplaceTempView(prefix + name)


def _exploded_credits_sql(lines_view: str) -> str:
    """Build SQL that explodes credits into rows, keeping the cost only on each line's first row."""
    return f"""
        SELECT usage_date, service.description AS service_description,
               project.id AS project_id, project.name AS project_name, currency, labels,
               if(credit_no > 0, NULL, cost) AS cost, credit
        FROM {lines_view} LATERAL VIEW OUTER posexplode(credits.amount) AS credit_no, credit"""


def _label_sql(keys: Sequence[str], default: str) -> str:
    positions = [f"array_position(labels.key, '{key}')" for key in keys]
    matched_positions = ", ".join(
        f"if({position} > 0, {position}, NULL)" for position in positions
    )
    return f"coalesce(try_element_at(labels, int(least({matched_positions}, NULL))).value, '{default}')"


def _totals_sql(source_sql: str, group_keys: Sequence[str], gross_alias: str) -> str:
    gross = sum_money_sql("cost")
    credits = f"coalesce({sum_money_sql('credit')}, 0)"
    return f"""
        SELECT {", ".join(group_keys)}, round({gross}, 4) AS {gross_alias},
               round({credits}, 4) AS total_credits, round({gross} + {credits}, 4) AS net_cost
        FROM ({source_sql}) GROUP BY ALL"""


def _allocation_sql(source_sql: str) -> str:
    labelled_sql = f"""
        SELECT *, {_label_sql(ENVIRONMENT_KEYS, UNALLOCATED)} AS environment,
               {_label_sql(COST_CENTER_KEYS, UNALLOCATED)} AS cost_center,
               {_label_sql(MANAGED_BY_KEYS, MANUAL)} AS managed_by
        FROM ({source_sql})"""
    return _totals_sql(labelled_sql, ALLOCATION_KEYS, "gross_cost")


def _anomaly_sql(daily_view: str, rule: SpikeRule) -> str:
    scaled_diff = "cost_difference * 100000"
    pct_thousandths = (
        f"try_divide({scaled_diff} - try_mod({scaled_diff}, {BASELINE}), {BASELINE})"
    )
    return f"""
        SELECT {", ".join(SUBJECT_COLUMNS)}, net_cost,
               round(mean, 4) AS {BASELINE},
               round(cast(net_cost AS {SERIES_COST}) - mean, 4) AS cost_difference,
               cast(cast({pct_thousandths} AS decimal(30,0)) * 0.001 AS decimal(30,2))
                   AS percentage_increase,
               ({BASELINE} > 0 AND cost_difference >= {BASELINE} * {rule.min_ratio}
                   AND cost_difference >= {rule.min_increase}) IS TRUE AS is_anomaly
        FROM (SELECT *, avg(cast(net_cost AS {SERIES_COST})) OVER history AS mean
              FROM {daily_view}
              WINDOW history AS (PARTITION BY {", ".join(SERIES_KEYS)}
                                 ORDER BY {", ".join(SERIES_ORDER)}
                                 ROWS BETWEEN {rule.lookback} PRECEDING AND 1 PRECEDING))"""


def publish_cost_views(
    spark: SparkSession, lines_view: str, namespace: str, rule: SpikeRule = DEFAULT_RULE
) -> dict[str, str]:
    """Create or replace the cost views over `lines_view` and return their qualified names.

    The views are defined in SQL because the catalog stores them as SQL text; tests check parity
    with the DataFrame operators. The views are not materialized.
    """
    publish = partial(publish_view, spark, namespace)
    exploded_sql = _exploded_credits_sql(lines_view)
    daily_view = publish(
        DAILY_VIEW, _totals_sql(exploded_sql, DAILY_KEYS, "total_gross_cost")
    )
    return {
        DAILY_VIEW: daily_view,
        ALLOCATION_VIEW: publish(ALLOCATION_VIEW, _allocation_sql(exploded_sql)),
        ANOMALY_VIEW: publish(ANOMALY_VIEW, _anomaly_sql(daily_view, rule)),
    }


def register_cost_views(
    spark: SparkSession,
    export_prefix: str,
    namespace: str,
    rule: SpikeRule = DEFAULT_RULE,
) -> dict[str, str]:
    """Publish all export tables matching a prefix as `billing_lines`, along with the cost views.

    This only needs to run once: new rows and new tables are picked up automatically.
    """
    lines_sql = export_family_sql(spark, export_prefix, namespace)
    lines_view = publish_view(spark, namespace, LINES_VIEW, lines_sql)
    return publish_cost_views(spark, lines_view, namespace, rule)


def view_control_totals(
    spark: SparkSession, qualified_names: dict[str, str]
) -> DataFrame:
    """Query each published view for its daily row count, net cost and anomaly count."""
    queries = [
        f"""SELECT '{view}' AS view_name, usage_date, count(*) AS row_count,
                   sum(net_cost) AS net_cost,
                   {"count_if(is_anomaly)" if view == ANOMALY_VIEW else "NULL"} AS anomaly_count
            FROM {qualified_name} GROUP BY usage_date"""
        for view, qualified_name in qualified_names.items()
    ]
    return spark.sql(" UNION ALL ".join(queries))


def anomaly_line_items(
    spark: SparkSession, export_prefix: str, namespace: str
) -> DataFrame:
    """Publish the views and use them to join each anomaly to its underlying billing lines."""
    anomaly_view = register_cost_views(spark, export_prefix, namespace)[ANOMALY_VIEW]
    return spark.sql(f"""
        SELECT line.*, spike.percentage_increase
        FROM {full_name(namespace, LINES_VIEW)} AS line
        JOIN (SELECT {", ".join(SUBJECT_COLUMNS)}, max(percentage_increase) AS percentage_increase
              FROM {anomaly_view} WHERE is_anomaly GROUP BY ALL) AS spike
          ON line.usage_date <=> spike.usage_date AND line.project.id <=> spike.project_id
         AND line.project.name <=> spike.project_name
         AND line.service.description <=> spike.service_description""")
