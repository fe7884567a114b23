"""Sales analytics: revenue trends, brand rankings and dashboard aggregates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.amounts import rounded_percentage, round_two_decimals
from tillhouse.functions.columns import alias_columns, null_to_zero
from tillhouse.functions.shop import has_status
from tillhouse.functions.times import TimeWindow, trunc_to_month
from tillhouse.models.dimensions import date_spine
from tillhouse.models.intermediate import item_profit, with_order_revenue
from tillhouse.operators.cube import cube_with_distinct_counts
from tillhouse.operators.joins import lookup


def compute_monthly_growth(order_fact: DataFrame) -> DataFrame:
    """Compute monthly revenue and orders, latest month first, with growth over the previous month that had orders."""
    by_month = order_fact.groupBy(trunc_to_month("order_date").alias("sale_month"))
    monthly_totals = by_month.agg(
        *alias_columns(revenue=F.sum("total_sale_amount"), orders=F.count("*"))
    )
    # The window input is only one row per month. Null months get their own partition so lag() never uses them.
    month_window = Window.partitionBy(F.col("sale_month").isNull()).orderBy(
        "sale_month"
    )
    columns = ["sale_month"]
    for metric in ("revenue", "orders"):
        previous_value = F.lag(metric).over(month_window)
        columns += [
            metric,
            rounded_percentage(F.col(metric) - previous_value, previous_value).alias(
                f"{metric}_growth_pct"
            ),
        ]
    return monthly_totals.select(*columns).orderBy(F.desc_nulls_last("sale_month"))


def brand_sales_from_fact(sales_fact: DataFrame) -> DataFrame:
    """Select completed sales for `get_top_brands` from the sales fact, without a join."""
    metrics = alias_columns(revenue="sale_price", profit="gross_profit", units=F.lit(1))
    return sales_fact.where("is_completed").select("product_brand", *metrics)


def brand_sales_from_items(enriched_items: DataFrame, products: DataFrame) -> DataFrame:
    """Build completed sales for `get_top_brands` when no fact table exists, aggregating by product before the join."""
    product_totals = (
        enriched_items.where(has_status("Complete", "order_item_status"))
        .groupBy("product_id")
        .agg(
            *alias_columns(
                revenue=F.sum("sale_price"),
                profit=F.sum(item_profit()),
                units=F.count("*"),
            )
        )
    )
    return product_totals.join(
        products.select("product_id", *alias_columns(product_brand="brand")),
        "product_id",
        "left",
    )


def get_top_brands(brand_sales: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top brands by revenue. Expects the columns `product_brand`, `revenue`, `profit` and `units`."""
    brand_totals = (
        brand_sales.groupBy("product_brand")
        .agg(
            *alias_columns(
                total_revenue=F.sum("revenue"),
                total_profit=F.sum("profit"),
                units_sold=F.sum("units"),
            )
        )
        .withColumn(
            "profit_margin_pct", rounded_percentage("total_profit", "total_revenue")
        )
    )
    ranked_brands = brand_totals.orderBy(
        round_two_decimals("total_revenue").desc_nulls_last(),
        F.asc_nulls_last("product_brand"),
    )
    return ranked_brands.limit(limit)


def compute_revenue_by_calendar_month(
    order_fact: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute revenue and profit per calendar month. Orders outside the calendar are grouped under a null month."""
    daily_totals = order_fact.groupBy(F.col("order_date").alias("date_day")).agg(
        *alias_columns(
            revenue=F.sum("total_sale_amount"), profit=F.sum("total_profit_amount")
        )
    )
    by_month = daily_totals.join(calendar, "date_day", "left").groupBy("year_month")
    return by_month.agg(
        *alias_columns(total_revenue=F.sum("revenue"), total_profit=F.sum("profit"))
    ).orderBy("year_month")


def join_calendar_to_sales(calendar: DataFrame, daily_kpis: DataFrame) -> DataFrame:
    """Left join daily KPIs to the calendar for weekday and weekly comparisons, filling days without sales with 0."""
    metrics = ("total_orders", "unique_customers", "total_revenue", "total_profit")
    calendar_kpis = calendar.join(
        daily_kpis.withColumnRenamed("date", "date_day"), "date_day", "left"
    )
    return calendar_kpis.select(
        *calendar.columns, *(null_to_zero(name).alias(name) for name in metrics)
    )


def denormalize_orders(
    order_fact: DataFrame, calendar: DataFrame, users: DataFrame
) -> DataFrame:
    """Return exactly one row per order with its date attributes, amounts and current customer attributes."""
    date_attributes = calendar.select(
        F.col("date_day").alias("order_date"), "year_month", "year_quarter"
    )
    customers = users.select(
        "user_id", F.col("country").alias("customer_country"), "traffic_source"
    )
    return lookup(
        lookup(order_fact, customers, "user_id"), date_attributes, "order_date"
    ).select(
        *("order_id", "order_date", "year_month", "year_quarter"),
        *("total_sale_amount", "total_profit_amount", "hours_to_deliver"),
        *("customer_country", "traffic_source", "order_status"),
    )


def compute_trailing_kpis(
    orders: DataFrame,
    items: DataFrame,
    start_date: date,
    end_date: date,
    window_sizes: Sequence[int] = (7, 28),
) -> DataFrame:
    """Compute orders, exact distinct customers and revenue over trailing windows of `window_sizes` days for each date.

    Each order date counts toward distinct customers only until that customer's next order date. A customer is
    therefore counted once per window, so distinct counts become sums and only daily totals need to be exploded.
    """
    max_window_size = max(window_sizes)
    lookback_start = datetime.combine(
        start_date - timedelta(days=max_window_size - 1), time()
    )
    orders_in_range = orders.where(
        TimeWindow.days_from(
            lookback_start, (end_date - start_date).days + max_window_size
        ).holds("created_at")
    )
    customer_daily_totals = (
        with_order_revenue(orders_in_range, items)
        .groupBy("user_id", F.to_date("created_at").alias("day"))
        .agg(*alias_columns(orders=F.count("*"), revenue=F.sum("revenue")))
    )
    days_to_next_order = F.datediff(
        F.lead("day").over(Window.partitionBy("user_id").orderBy("day")), "day"
    )
    daily_totals = (
        customer_daily_totals.withColumn(
            "stands_for", F.least(days_to_next_order, F.lit(max_window_size))
        )
        .groupBy("day", "stands_for")
        .agg(
            *alias_columns(
                orders=F.sum("orders"),
                customers=F.count("user_id"),
                revenue=F.sum("revenue"),
            )
        )
    )

    day_offset = F.col("age")
    exploded_df = daily_totals.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max_window_size - 1)))
    )
    exploded_df = exploded_df.withColumn(
        "customers", F.when(day_offset < F.col("stands_for"), F.col("customers"))
    )
    agg_exprs = {
        f"{metric}_{window_size}d": F.sum(
            F.when(day_offset < window_size, F.col(metric))
        )
        for metric in ("orders", "customers", "revenue")
        for window_size in window_sizes
    }
    window_totals = exploded_df.groupBy(
        F.date_add("day", day_offset).alias("kpi_date")
    ).agg(*alias_columns(**agg_exprs))
    dates = date_spine(orders.sparkSession, start_date, end_date).toDF("kpi_date")
    return dates.join(window_totals, "kpi_date", "left").select(
        "kpi_date", *(null_to_zero(name).alias(name) for name in agg_exprs)
    )


def compute_dashboard_totals(
    enriched_items: DataFrame, products: DataFrame, users: DataFrame
) -> DataFrame:
    """Cube completed sales by month, category and country. The `all_*` flags distinguish subtotals from null values."""
    completed_items = enriched_items.where(has_status("Complete", "order_item_status"))
    joined_df = lookup(
        completed_items, products.select("product_id", "category"), "product_id"
    )
    joined_df = lookup(joined_df, users.select("user_id", "country"), "user_id")
    sales_df = joined_df.withColumns(
        {"sale_month": trunc_to_month("order_item_created_at"), "profit": item_profit()}
    )
    return cube_with_distinct_counts(
        sales_df.withColumns({"units": F.lit(1), "revenue": F.col("sale_price")}),
        dimensions={
            "sale_month": "all_months",
            "category": "all_categories",
            "country": "all_countries",
        },
        distinct={"orders": "order_id", "customers": "user_id"},
        sums=["units", "revenue", "profit"],
    ).select(
        *(
            "sale_month",
            "category",
            "country",
            "all_months",
            "all_categories",
            "all_countries",
        ),
        *("units", "orders", "customers", "revenue", "profit"),
    )
