"""Customer analytics: cohort retention, lifetime value, RFM scores and account linking."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.amounts import (
    safe_divide,
    rounded_percentage,
    round_two_decimals,
)
from tillhouse.functions.columns import alias_columns, null_to_zero
from tillhouse.functions.times import timestamp_lit, calendar_days_between, month_label
from tillhouse.models.intermediate import (
    aggregate_customer_months,
    filter_valid_customer_orders,
    with_order_revenue,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import semi_join_keys, lookup
from tillhouse.operators.ranks import value_distribution
from tillhouse.session import checkpoint_frame, materialize

MAX_RFM_SCORE = 5

# An IP address shared by more accounts than this is treated as an office or carrier gateway, not a household.
MAX_ACCOUNTS_PER_ADDRESS = 10


def compute_retention_pivot(
    orders: DataFrame, periods: Sequence[int] = (1, 2, 3, 6, 12)
) -> DataFrame:
    """Return one row per cohort with its retention rate at each month offset, or null if no customer ordered then."""
    active_counts = {
        period: F.count_if(F.col("period_number") == period) for period in (0, *periods)
    }
    retention_rates = {
        f"m{period}_retention": rounded_percentage(
            F.nullifzero(active_counts[period]), active_counts[0]
        )
        for period in periods
    }
    cohorts = (
        aggregate_customer_months(orders)
        .groupBy("cohort_month")
        .agg(*alias_columns(cohort_size=active_counts[0], **retention_rates))
    )
    return cohorts.select(
        month_label("cohort_month").alias("cohort_label"),
        "cohort_size",
        *retention_rates,
    )


def compute_lifetime_value(
    orders: DataFrame, items: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute cumulative revenue per customer by cohort and acquisition source, filling gaps between active months."""
    cohort_keys = ("cohort_month", "traffic_source")
    customer_months = aggregate_customer_months(
        with_order_revenue(orders, items), revenue=F.sum("revenue")
    )
    period_totals = (
        customer_months.join(
            users.select("user_id", "traffic_source"), "user_id", "left"
        )
        .groupBy(*cohort_keys, F.col("period_number").alias("period"))
        .agg(
            *alias_columns(active=F.count("*"), revenue=null_to_zero(F.sum("revenue")))
        )
    )
    cumulative_window = Window.partitionBy(*cohort_keys).orderBy("period")
    # Forward-fill each active period's cumulative values across the inactive periods that follow it.
    running_totals = period_totals.withColumns(
        {
            "cohort_size": F.first("active").over(cumulative_window),
            "cumulative_revenue": F.sum("revenue").over(cumulative_window),
            "through": F.coalesce(
                F.lead("period").over(cumulative_window) - 1, "period"
            ),
        }
    )
    return running_totals.withColumn(
        "period_number", F.explode(F.sequence("period", "through"))
    ).select(
        *cohort_keys,
        "period_number",
        "cohort_size",
        F.when(F.col("period_number") == F.col("period"), F.col("revenue"))
        .otherwise(0.0)
        .alias("period_revenue"),
        "cumulative_revenue",
        safe_divide("cumulative_revenue", "cohort_size").alias("value_per_user"),
    )


def compute_rfm_scores(
    orders: DataFrame, items: DataFrame, as_of: datetime
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value, by the share ranking strictly lower.

    To avoid a global sort of customers, four quintile thresholds are derived from each measure's distribution.
    Those twelve values are collected to the driver and compared with each customer row as literals.
    """
    valid_orders = with_order_revenue(
        filter_valid_customer_orders(orders).where(
            F.col("created_at") < timestamp_lit(as_of)
        ),
        items,
    )
    customers = checkpoint_frame(
        valid_orders.groupBy("user_id").agg(
            *alias_columns(
                recency_days=calendar_days_between(
                    F.max("created_at"), timestamp_lit(as_of)
                ),
                frequency=F.count("*"),
                monetary=round_two_decimals(null_to_zero(F.sum("revenue"))),
            )
        )
    )
    rank_exprs = {
        "recency": -F.col("recency_days"),
        "frequency": F.col("frequency"),
        "monetary": F.col("monetary"),
    }
    unpivoted = customers.select(*alias_columns(**rank_exprs)).unpivot(
        [], list(rank_exprs), "measure", "merit"
    )
    quintile_conditions = [
        F.col("below") * MAX_RFM_SCORE >= F.col("total") * quintile
        for quintile in range(1, MAX_RFM_SCORE)
    ]
    thresholds_expr = F.array_compact(
        F.array(
            *(
                F.min(F.when(condition, F.col("merit")))
                for condition in quintile_conditions
            )
        )
    )
    distribution = value_distribution(unpivoted, ["measure"], "merit", block_width=10)
    thresholds = dict(distribution.groupBy("measure").agg(thresholds_expr).collect())
    return customers.withColumns(
        {
            f"{measure}_score": sum(
                (
                    (rank_expr >= threshold).cast("int")
                    for threshold in thresholds.get(measure, [])
                ),
                F.lit(1),
            )
            for measure, rank_expr in rank_exprs.items()
        }
    )


def group_linked_accounts(users: DataFrame, events: DataFrame) -> DataFrame:
    """Group accounts that are transitively linked by shared emails or IP addresses."""
    accounts = users.select("user_id")
    normalized_email = F.translate(F.trim("email"), ascii_uppercase, ascii_lowercase)
    emails = users.select(
        "user_id", *alias_columns(is_email=F.lit(True), value=normalized_email)
    )
    ip_addresses = (
        events.select(
            "user_id", *alias_columns(is_email=F.lit(False), value="ip_address")
        )
        .dropna()
        .distinct()
    )
    identifiers = materialize(
        union_all([emails, semi_join_keys(ip_addresses, accounts)]).where(
            F.col("value") != ""
        )
    )

    # Link each account to the lowest user ID sharing the identifier. A star graph avoids quadratic pairwise edges.
    identifier_stats = identifiers.groupBy("is_email", "value").agg(
        *alias_columns(hub=F.min("user_id"), accounts=F.count("*"))
    )
    is_personal = F.col("is_email") | (F.col("accounts") <= MAX_ACCOUNTS_PER_ADDRESS)
    edges = lookup(
        identifiers,
        identifier_stats.where((F.col("accounts") > 1) & is_personal),
        ["is_email", "value"],
        "inner",
    )
    components = connected_components(
        edges.select(*alias_columns(a="user_id", b="hub"))
    )

    groups = components.groupBy("component").agg(
        *alias_columns(group_id=F.min("node"), group_size=F.count("*"))
    )
    linked_accounts = lookup(components, groups, "component").withColumnRenamed(
        "node", "user_id"
    )
    return accounts.join(linked_accounts, "user_id", "left").select(
        "user_id",
        *alias_columns(
            group_id=F.coalesce("group_id", "user_id"),
            group_size=F.coalesce("group_size", F.lit(1)),
        ),
    )
