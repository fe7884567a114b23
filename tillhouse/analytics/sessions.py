"""Session-level clickstream analytics. Duplicate events are counted once in every report."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import percentage, safe_divide
from tillhouse.functions.casts import safe_integer
from tillhouse.functions.columns import ColumnOrName, alias_columns, null_to_zero
from tillhouse.functions.shop import (
    has_event_type,
    is_not_cancelled,
    strip_query_string,
    event_sort_key,
)
from tillhouse.functions.times import seconds_between
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import (
    NextValue,
    WindowMeasure,
    PreviousValue,
    find_hot_keys,
    with_window_measures,
)
from tillhouse.session import checkpoint_frame

PRODUCT_PAGE_PREFIX = "/product/"
PURCHASE_PAGE = "/purchase"


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Return one row per session. Every column is an aggregate, so skewed sessions benefit from partial aggregation.

    Duplicate events affect only the counts. They are detected from three narrow columns and offset with negative
    weights, which avoids shuffling full event rows to deduplicate them.
    """
    session_events = events.dropna(subset=["session_id"]).withColumn(
        "is_view", has_event_type("product")
    )
    duplicate_corrections = session_events.groupBy(
        "event_id", "session_id", "is_view"
    ).agg((1 - F.count("*")).alias("weight"))
    weighted_events = session_events.withColumns(
        {"weight": F.lit(1), "position": F.struct(event_sort_key(), "event_id")}
    )
    position = F.col("position")
    weight = F.col("weight")
    first_event = F.min_by(F.struct("traffic_source", "browser", "uri"), position)
    by_session = union_all(
        [weighted_events, duplicate_corrections.where(weight < 0)]
    ).groupBy("session_id")
    return by_session.agg(
        *alias_columns(
            user_id=F.min_by("user_id", F.when(F.col("user_id").isNotNull(), position)),
            traffic_source=first_event["traffic_source"],
            browser=first_event["browser"],
            landing_uri=first_event["uri"],
            exit_event_type=F.max_by("event_type", position),
            started_at=F.min("created_at"),
            ended_at=F.max("created_at"),
            duration_seconds=seconds_between(F.min("created_at"), F.max("created_at")),
            event_count=F.sum(weight),
            product_views=F.sum(weight * F.col("is_view").cast("int")),
            has_cart=F.bool_or(has_event_type("cart")),
            has_purchase=F.bool_or(has_event_type("purchase")),
        )
    )


def compute_ordered_funnel(events: DataFrame) -> DataFrame:
    """Count sessions at each step of the ordered view, cart, purchase funnel, by their first event's date and source."""
    windowed_events = _apply_session_window(
        events,
        {"earlier_view": PreviousValue("view")},
        session_date=F.to_date("created_at"),
        traffic_source="traffic_source",
        view=F.when(has_event_type("product"), True),
        is_cart=has_event_type("cart"),
        is_purchase=has_event_type("purchase"),
    )
    position = F.struct("step", "event_id")
    sessions = windowed_events.groupBy("session_id").agg(
        *alias_columns(
            entry=F.min_by(F.struct("session_date", "traffic_source"), position),
            view=F.max("view"),
            first_cart=F.min(
                F.when(F.col("is_cart") & F.col("earlier_view"), position)
            ),
            last_purchase=F.max(F.when(F.col("is_purchase"), position)),
        )
    )
    by_date_and_source = sessions.select("*", "entry.*").groupBy(
        "session_date", "traffic_source"
    )
    funnel = by_date_and_source.agg(
        *alias_columns(
            sessions=F.count("*"),
            viewed=F.count("view"),
            carted=F.count("first_cart"),
            purchased=F.count_if(F.col("last_purchase") > F.col("first_cart")),
        )
    )
    return funnel.withColumn("conversion_pct", percentage("purchased", "viewed"))


def compute_view_conversion(
    events: DataFrame, products: DataFrame, items: DataFrame
) -> DataFrame:
    """Count page views, cart additions and units ordered per product, attributing cart events to the latest view."""
    page = strip_query_string()
    parsed_id = safe_integer(F.substr(page, F.lit(len(PRODUCT_PAGE_PREFIX) + 1)))
    viewed_product_id = F.when(
        page == F.concat(F.lit(PRODUCT_PAGE_PREFIX), parsed_id.cast("string")),
        parsed_id,
    ).alias("product_id")

    # Wrap the ID in a struct so a product event with a malformed URI is non-null and still supersedes the previous view.
    windowed_events = _apply_session_window(
        events.where(F.col("event_type").isin("product", "cart")),
        {"latest_view": PreviousValue("view")},
        view=F.when(has_event_type("product"), F.struct(viewed_product_id)),
    )
    attributed_product_id = F.coalesce("view", "latest_view")["product_id"].alias(
        "product_id"
    )
    session_product_counts = windowed_events.groupBy(
        "session_id", attributed_product_id
    ).agg(
        *alias_columns(views=F.count("view"), cart_adds=F.count("*") - F.count("view"))
    )
    sessionless_views = events.where(
        has_event_type("product") & F.col("session_id").isNull()
    ).select("event_id", viewed_product_id)
    product_traffic = (
        union_all(
            [
                session_product_counts,
                sessionless_views.distinct().withColumn("views", F.lit(1)),
            ]
        )
        .groupBy("product_id")
        .agg(
            *alias_columns(
                views=F.sum("views"),
                viewing_sessions=F.count_if(
                    F.col("session_id").isNotNull() & (F.col("views") > 0)
                ),
                cart_adds=F.sum("cart_adds"),
            )
        )
    )

    units_ordered = (
        items.where(is_not_cancelled())
        .groupBy("product_id")
        .agg(F.count("*").alias("units_ordered"))
    )
    count_columns = (
        null_to_zero(name).alias(name)
        for name in ("views", "viewing_sessions", "cart_adds", "units_ordered")
    )
    product_metrics = products.join(product_traffic, "product_id", "left").join(
        units_ordered, "product_id", "left"
    )
    return product_metrics.select("product_id", *count_columns).withColumn(
        "cart_adds_per_view", safe_divide("cart_adds", "views")
    )


def compute_purchase_probabilities(events: DataFrame, max_steps: int = 10) -> DataFrame:
    """Compute each page's probability of reaching the purchase page within `max_steps` of the observed Markov chain.

    Events are read once. Each iteration uses a join to multiply the sparse transition matrix by the probability vector.
    """
    windowed_events = _apply_session_window(
        events.dropna(subset=["uri"]),
        {"next_page": NextValue("page")},
        page=strip_query_string(),
    )
    transitions = checkpoint_frame(
        windowed_events.groupBy("page", "next_page").agg(F.count("*").alias("moves"))
    )

    expected_value = null_to_zero(F.sum(F.col("moves") * F.col("next_value"))) / F.sum(
        "moves"
    )
    probability = F.when(F.col("page") == PURCHASE_PAGE, 1.0).otherwise(expected_value)
    agg_exprs = alias_columns(visits=F.sum("moves"), purchase_probability=probability)
    next_page_columns = alias_columns(
        next_page="page", next_value="purchase_probability"
    )

    scored_transitions = transitions.withColumn(
        "next_value", F.when(F.col("next_page") == PURCHASE_PAGE, 1.0)
    )
    for _ in range(max_steps - 1):
        page_probabilities = (
            scored_transitions.groupBy("page")
            .agg(*agg_exprs)
            .where("purchase_probability > 0")
        )
        scored_transitions = lookup(
            transitions, page_probabilities.select(*next_page_columns), "next_page"
        )
    return scored_transitions.groupBy("page").agg(*agg_exprs)


def _apply_session_window(
    events: DataFrame, measures: Mapping[str, WindowMeasure], **columns: ColumnOrName
) -> DataFrame:
    """Select `columns` from events that have a session ID, deduplicate, and compute `measures` in order per session."""
    session_events = events.dropna(subset=["session_id"]).select(
        "session_id", "event_id", *alias_columns(step=event_sort_key(), **columns)
    )
    hot_keys = find_hot_keys(session_events, "session_id")
    return with_window_measures(
        session_events,
        "session_id",
        ["step", "event_id"],
        measures,
        hot_keys,
        drop_copies=True,
    )
