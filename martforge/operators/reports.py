"""Business reports over the marts.

Several reports need an attribute of a customer or a product, and one
customer or one product can carry a large share of all orders or lines.
These reports aggregate the fact to (key, month) or (key, price) grain
*before* joining the dimension: the partial aggregate collapses a hot key to
one row per map task, so the join and the final grouping never see a skewed
partition, and the join input is small enough for Spark to broadcast when
its measured size allows.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions import MONEY, date_literal, divide_half_away, month_start, safe_divide, whole_months_between
from martforge.operators.marts import not_cancelled
from martforge.sources.storage import stored


def _zero():
    return F.lit(Decimal("0.00"))


def _sum28(col) -> F.Column:
    return F.sum(col).cast("decimal(28,2)")


def _line_totals_by_product(items: DataFrame, orders: DataFrame, *extra_keys) -> DataFrame:
    """Lines of orders not cancelled, summed per product and ``extra_keys``.

    ``orders`` supplies ``order_id``, ``order_status`` and ``order_date``;
    lines whose order is missing are dropped, as the order-line fact does.
    """
    o = orders.where(not_cancelled()).select(
        "order_id", month_start("order_date").alias("order_month")
    )
    return (
        items.join(o, "order_id", "inner")
        .groupBy("product_id", *extra_keys)
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum("quantity").alias("quantity"),
            F.sum("line_amount").alias("revenue"),
        )
    )


def product_category_margin_monthly(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly revenue, cost and margin per product category.

    Cost is the product's current unit cost times the quantity; because the
    cost is constant per product, the sum over a product's lines equals the
    cost times their total quantity, exactly.
    """
    per_product = _line_totals_by_product(items, orders, "order_month")
    p = products.select("product_id", "product_category", "unit_cost")
    cost = (F.col("unit_cost") * F.col("quantity").cast("decimal(20,0)")).cast("decimal(28,2)")
    priced = per_product.join(p, "product_id", "inner").select(
        "order_month", "product_category", "line_count", "quantity", "revenue", cost.alias("cost")
    )
    monthly = priced.groupBy("order_month", "product_category").agg(
        F.sum("line_count").cast("bigint").alias("line_count"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        _sum28("revenue").alias("revenue"),
        _sum28("cost").alias("cost"),
    )
    return monthly.withColumn("margin", (F.col("revenue") - F.col("cost")).cast("decimal(28,2)"))


def top_products_by_margin(
    items: DataFrame, orders: DataFrame, products: DataFrame, top_n: int = 20
) -> DataFrame:
    """The ``top_n`` products by total gross margin, ties by product id."""
    per_product = _line_totals_by_product(items, orders)
    p = products.select("product_id", "product_name", "unit_cost")
    margin = (
        F.col("revenue") - F.col("unit_cost") * F.col("quantity").cast("decimal(20,0)")
    ).cast("decimal(28,2)")
    ranked = (
        per_product.join(p, "product_id", "inner")
        .select("product_id", "product_name", margin.alias("total_margin"), "line_count")
        .orderBy(F.col("total_margin").desc(), F.col("product_id").asc())
        .limit(top_n)
    )
    order = Window.orderBy(F.col("total_margin").desc(), F.col("product_id").asc())
    return ranked.select(
        F.row_number().over(order).cast("int").alias("product_rank"),
        "product_id",
        "product_name",
        "total_margin",
        "line_count",
    )


def negative_margin_products(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Products sold below current cost: loss lines, units and total loss.

    A line's margin is quantity * (price - cost), so every line of one
    product with the same price and the same sign of quantity has a margin
    of the same sign.  Lines are therefore summed at that grain first and
    only then priced against the catalogue.
    """
    per_price = _line_totals_by_product(
        items.withColumn("qty_sign", F.signum("quantity").cast("int")), orders, "unit_price", "qty_sign"
    )
    p = products.select("product_id", "product_name", "unit_cost")
    margin = (
        F.col("revenue") - F.col("unit_cost") * F.col("quantity").cast("decimal(20,0)")
    ).cast("decimal(28,2)")
    losing = (
        per_price.join(p, "product_id", "inner")
        .where((F.col("unit_price") - F.col("unit_cost")) * F.col("qty_sign") < 0)
        .select("product_id", "product_name", "line_count", "quantity", margin.alias("margin"))
    )
    return losing.groupBy("product_id", "product_name").agg(
        F.sum("line_count").cast("bigint").alias("loss_lines"),
        F.sum("quantity").cast("bigint").alias("loss_quantity"),
        _sum28("margin").alias("total_loss"),
    )


def payment_method_mix_monthly(payments: DataFrame) -> DataFrame:
    """Monthly count and amount of successful payments per staged method."""
    ok = payments.where((F.col("payment_status") == "succeeded") & F.col("paid_at").isNotNull())
    return ok.groupBy(
        month_start(F.to_date("paid_at")).alias("paid_month"), "payment_method"
    ).agg(F.count(F.lit(1)).alias("payment_count"), _sum28("payment_amount").alias("amount"))


def failed_payment_rate_by_method(payments: DataFrame) -> DataFrame:
    """Attempts, failures and failure rate per staged payment method."""
    attempts = payments.where(F.col("payment_status").isin("succeeded", "failed"))
    return attempts.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("payment_status") == "failed", F.lit(1))).alias("failed"),
    ).withColumn("failure_rate", (F.col("failed") / F.col("attempts")).cast("double"))


def daily_cash_received(payments: DataFrame) -> DataFrame:
    """Money received and refunded per calendar day of payment."""
    status = F.col("payment_status")
    cash = payments.where(F.col("paid_at").isNotNull() & status.isin("succeeded", "refunded"))
    daily = cash.groupBy(F.to_date("paid_at").alias("paid_date")).agg(
        F.coalesce(_sum28(F.when(status == "succeeded", F.col("payment_amount"))), _zero())
        .cast("decimal(28,2)")
        .alias("received"),
        F.coalesce(_sum28(F.when(status == "refunded", F.col("payment_amount"))), _zero())
        .cast("decimal(28,2)")
        .alias("refunded"),
        F.count(F.lit(1)).alias("payment_count"),
    )
    return daily.select(
        "paid_date",
        "received",
        "refunded",
        (F.col("received") - F.col("refunded")).cast("decimal(29,2)").alias("net_cash"),
        "payment_count",
    )


def refund_summary_monthly(orders: DataFrame) -> DataFrame:
    """Per order month, over orders not cancelled: orders, refunded orders, paid and refunded money."""
    return (
        orders.where(not_cancelled())
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.count(F.when(F.col("refunded_amount") > 0, F.lit(1))).alias("refunded_order_count"),
            _sum28("paid_amount").alias("paid_amount"),
            _sum28("refunded_amount").alias("refunded_amount"),
        )
    )


def payment_gross_reconciliation(orders: DataFrame) -> DataFrame:
    """Per order month, paid orders whose successful payments miss their line total."""
    paid, gross = F.col("paid_amount"), F.col("gross_order_amount")
    return (
        orders.where(F.col("is_paid_order"))
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.count(F.when(paid == gross, F.lit(1))).alias("exact_count"),
            F.count(F.when(paid < gross, F.lit(1))).alias("underpaid_count"),
            F.count(F.when(paid > gross, F.lit(1))).alias("overpaid_count"),
            F.coalesce(_sum28(F.when(paid < gross, gross - paid)), _zero()).cast("decimal(28,2)").alias("shortfall"),
            F.coalesce(_sum28(F.when(paid > gross, paid - gross)), _zero()).cast("decimal(28,2)").alias("excess"),
        )
    )


def _customer_months(orders: DataFrame) -> DataFrame:
    """Orders summed per (customer, order month): the grain the customer reports start from."""
    return orders.groupBy("customer_id", month_start("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("net_paid_amount").alias("net_revenue"),
    )


def customer_cohort_revenue(orders: DataFrame) -> DataFrame:
    """Revenue by first-order cohort month and months since that first order.

    The window runs over (customer, month) rows, at most one per month per
    customer, so even the busiest customer is a handful of rows.
    """
    qualifying = orders.where(F.col("customer_id").isNotNull() & not_cancelled())
    months = _customer_months(qualifying)
    cohort = F.min("order_month").over(Window.partitionBy("customer_id"))
    with_cohort = months.withColumn("cohort_month", cohort)
    return with_cohort.groupBy(
        "cohort_month", whole_months_between(F.col("cohort_month"), F.col("order_month")).alias("months_since")
    ).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("order_count").cast("bigint").alias("order_count"),
        _sum28("net_revenue").alias("net_revenue"),
    )


def repeat_customer_rate_monthly(orders: DataFrame) -> DataFrame:
    """Per month, paying customers split into returning and first-time payers."""
    paying = orders.where(F.col("is_paid_order") & F.col("customer_id").isNotNull())
    months = paying.select("customer_id", month_start("order_date").alias("order_month")).distinct()
    first = F.min("order_month").over(Window.partitionBy("customer_id"))
    flagged = months.withColumn("returning", F.col("order_month") > first)
    return (
        flagged.groupBy("order_month")
        .agg(
            F.count(F.lit(1)).alias("paying_customers"),
            F.count(F.when(F.col("returning"), F.lit(1))).alias("returning_customers"),
        )
        .withColumn("new_customers", F.col("paying_customers") - F.col("returning_customers"))
    )


def revenue_by_country_monthly(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly orders and net revenue per customer country, over orders not cancelled."""
    months = _customer_months(orders.where(not_cancelled()))
    c = customers.select("customer_id", "country_code")
    return (
        months.join(c, "customer_id", "left")
        .groupBy("order_month", "country_code")
        .agg(
            F.sum("order_count").cast("bigint").alias("order_count"),
            _sum28("net_revenue").alias("net_revenue"),
        )
    )


def customer_segment_summary(customers: DataFrame) -> DataFrame:
    """Customers, lifetime value and orders per segment and staged country code."""
    return customers.groupBy("customer_segment", "country_code").agg(
        F.count(F.lit(1)).alias("customers"),
        _sum28("lifetime_value").alias("lifetime_value"),
        F.sum("lifetime_order_count").cast("bigint").alias("lifetime_order_count"),
    )


def top_customers_by_value(customers: DataFrame, top_n: int = 100) -> DataFrame:
    """The ``top_n`` customers by lifetime value, ties by customer id.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge
    of those small lists, so no task sorts the whole table.
    """
    order = [F.col("lifetime_value").desc(), F.col("customer_id").asc()]
    top = customers.orderBy(*order).limit(top_n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("customer_rank"),
        "customer_id",
        "customer_name",
        "country_code",
        "lifetime_order_count",
        "lifetime_value",
        "customer_segment",
    )


def orders_by_status_group(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Monthly order counts per status group; unmatched statuses form the NULL group."""
    lookup = statuses.select("order_status", "status_group", "is_terminal")
    return (
        orders.join(lookup, "order_status", "left")
        .groupBy(month_start("order_date").alias("order_month"), "status_group")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.count(F.when(F.col("is_terminal"), F.lit(1))).alias("terminal_order_count"),
        )
    )


def stale_open_orders(
    orders: DataFrame, statuses: DataFrame, as_of: dt.date | str, max_age_days: int = 14
) -> DataFrame:
    """Orders in a non-terminal status ``max_age_days`` or more after their order date."""
    today = date_literal(as_of)
    lookup = statuses.select("order_status", "status_group", "is_terminal")
    stale = orders.where(F.col("order_date") <= F.date_sub(today, max_age_days)).join(
        lookup, "order_status", "inner"
    )
    return stale.where(~F.col("is_terminal")).select(
        "order_id",
        "customer_id",
        "order_status",
        "status_group",
        "order_date",
        F.datediff(today, F.col("order_date")).cast("int").alias("age_days"),
    )


def late_loaded_orders(orders: DataFrame, lookback_days: int = 3) -> DataFrame:
    """Per order date, orders that landed after the next run's lookback had passed them."""
    load_day = F.to_date("_loaded_at")
    late = F.col("order_date") < F.date_sub(load_day, lookback_days + 1)
    delay = F.datediff(load_day, F.col("order_date"))
    return (
        orders.groupBy("order_date")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.count(F.when(late, F.lit(1))).alias("late_order_count"),
            F.max(F.when(late, delay)).cast("int").alias("max_delay_days"),
        )
        .where(F.col("late_order_count") > 0)
    )


def approx_monthly_paying_customers(orders: DataFrame, exact_below: int = 1000, lg_k: int = 16) -> DataFrame:
    """Approximate distinct paying customers per month, exact for small months.

    Every month gets a mergeable HLL sketch (relative error about 0.4% at
    ``lg_k=16``), which travels through the shuffle instead of customer ids.
    Months whose estimate is near or below ``exact_below`` are then counted
    exactly over their own rows only, so small months carry no sketch error.
    """
    paying = orders.where(F.col("is_paid_order") & F.col("customer_id").isNotNull()).select(
        month_start("order_date").alias("order_month"), "customer_id"
    )
    sketched = paying.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("estimate"),
    )
    margin_of_error = int(exact_below * 1.1) + 10
    small = sketched.where(F.col("estimate") <= margin_of_error).select("order_month")
    exact = (
        paying.join(small, "order_month", "left_semi")
        .groupBy("order_month")
        .agg(F.count_distinct("customer_id").alias("exact"))
    )
    return sketched.join(exact, "order_month", "left").select(
        "order_month",
        F.coalesce(F.col("exact"), F.col("estimate")).cast("bigint").alias("paying_customers"),
        "order_count",
    )


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of gross order value per month.

    ``percentile_approx`` keeps a bounded summary per month; its rank error
    is at most n / ``accuracy``.
    """
    q = F.percentile_approx("gross_order_amount", [0.5, 0.9, 0.99], accuracy)
    monthly = (
        orders.where(not_cancelled())
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(q.alias("q"), F.count(F.lit(1)).alias("order_count"))
    )
    return monthly.select(
        "order_month",
        F.col("q")[0].cast(MONEY).alias("p50_gross"),
        F.col("q")[1].cast(MONEY).alias("p90_gross"),
        F.col("q")[2].cast(MONEY).alias("p99_gross"),
        "order_count",
    )


def payment_latency_by_method(orders: DataFrame, payments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """How long orders wait for their first successful payment, per method of that payment.

    Each order's first success is the earliest ``paid_at`` among its
    succeeded payments (ties by method name), found by one partial
    aggregate per order; the order's creation time comes from a join on the
    order id.  Latency is in hours; a payment stamped before its order was
    created gives a negative latency and is counted apart.
    """
    ok = payments.where((F.col("payment_status") == "succeeded") & F.col("paid_at").isNotNull())
    first = ok.groupBy("order_id").agg(F.min(F.struct("paid_at", "payment_method")).alias("f"))
    waits = first.join(orders.select("order_id", "created_at"), "order_id", "inner").select(
        F.col("f.payment_method").alias("payment_method"),
        (F.timestamp_diff("SECOND", F.col("created_at"), F.col("f.paid_at")) / F.lit(3600.0)).alias("hours"),
    )
    q = F.percentile_approx("hours", [0.5, 0.9], accuracy)
    return waits.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("hours").alias("avg_latency_hours"),
        q[0].alias("p50_latency_hours"),
        q[1].alias("p90_latency_hours"),
        F.count(F.when(F.col("hours") < 0, F.lit(1))).alias("negative_latency_orders"),
    )


def lapsed_customers_by_segment(
    customers: DataFrame, as_of: dt.date | str, lapsed_after_days: int = 90
) -> DataFrame:
    """Customers with orders whose latest order not cancelled is ``lapsed_after_days`` or more old.

    Per segment and staged country code: how many lapsed customers there
    are, the lifetime value they carry and how long, on average, they have
    been away.  Customers who never ordered are prospects, not lapsed.
    """
    today = date_literal(as_of)
    away = F.datediff(today, F.col("most_recent_order_date"))
    lapsed = customers.where(F.col("most_recent_order_date").isNotNull() & (away >= lapsed_after_days))
    return lapsed.groupBy("customer_segment", "country_code").agg(
        F.count(F.lit(1)).alias("lapsed_customers"),
        _sum28("lifetime_value").alias("lifetime_value"),
        F.avg(away).alias("avg_days_away"),
    )


def category_refund_rate_monthly(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Refunded over paid money per product category and order month, orders not cancelled.

    An order's money is split over its categories by their share of its lines,
    so a month's parts add up to its orders.  Orders without lines, or whose
    lines come to nothing, are left out; refunds count in the order's month.
    """
    categories = (
        items.join(products.select("product_id", "product_category"), "product_id")
        .groupBy("order_id", "product_category").agg(F.sum("line_amount").alias("amount"))
    )
    total = F.sum("amount").over(Window.partitionBy("order_id"))
    kept = orders.where(not_cancelled()).select(
        "order_id", month_start("order_date").alias("order_month"), "paid_amount", "refunded_amount"
    )
    share = F.col("amount").cast("double") / F.col("total").cast("double")
    return (
        categories.withColumn("total", total).where("total > 0").join(kept, "order_id")
        .groupBy("order_month", "product_category")
        .agg(
            F.sum(F.col("paid_amount").cast("double") * share).alias("paid_amount"),
            F.sum(F.col("refunded_amount").cast("double") * share).alias("refunded_amount"),
        )
        .withColumn("refund_rate", safe_divide(F.col("refunded_amount"), F.col("paid_amount")))
    )


def load_volume_anomalies(loads: dict[str, DataFrame]) -> DataFrame:
    """Rows that each table received per day, against the mean of the seven days before.

    ``loads`` maps table names to their ``_loaded_at``.  Days without a load
    count as 0.  Less than half the mean is ``low`` and more than twice it is
    ``high``.
    """
    days = None
    for name, rows in loads.items():
        counts = rows.groupBy(F.to_date("_loaded_at").alias("load_date")).agg(F.count(F.lit(1)).alias("row_count"))
        named = counts.where("load_date IS NOT NULL").select(F.lit(name).alias("table_name"), "load_date", "row_count")
        days = named if days is None else days.unionByName(named)
    # Each day also stands for the days up to the next load, which received nothing.
    following = F.lead("load_date").over(Window.partitionBy("table_name").orderBy("load_date"))
    spans = days.withColumn("upto", F.coalesce(F.date_sub(following, 1), F.col("load_date")))
    every = spans.withColumn("day", F.explode(F.sequence("load_date", "upto"))).select(
        "table_name",
        F.col("day").alias("load_date"),
        F.when(F.col("day") == F.col("load_date"), F.col("row_count")).otherwise(0).alias("row_count"),
    )
    before = Window.partitionBy("table_name").orderBy("load_date").rowsBetween(-7, -1)
    count, average = F.col("row_count"), F.col("trailing_average")
    status = F.when(count * 2 < average, "low").when(count > average * 2, "high").otherwise("normal")
    return every.withColumn("trailing_average", F.avg("row_count").over(before)).withColumn("status", status)


def order_status_transitions(extracts: DataFrame, loads: DataFrame) -> DataFrame:
    """Orders per pair of statuses in consecutive extracts, and the mean hours between.

    ``extracts`` has staged orders with ``extracted_at``, and ``loads`` every
    ``extracted_at`` there was, also of extracts without a staged order.  Only
    orders present in both of two neighbouring extracts count.  An order that kept its status
    has been in it until the later extract.
    """
    loads = loads.select("extracted_at").distinct().withColumn(
        "load_before", F.lag("extracted_at").over(Window.orderBy("extracted_at"))
    )
    turn = Window.partitionBy("order_id").orderBy("extracted_at")
    moves = extracts.select(
        "extracted_at",
        F.col("order_status").alias("to_status"),
        "updated_at",
        F.lag("extracted_at").over(turn).alias("seen_before"),
        F.lag("order_status").over(turn).alias("from_status"),
        F.lag("updated_at").over(turn).alias("since"),
    ).join(loads, "extracted_at").where("seen_before = load_before")
    until = F.when(F.col("from_status").eqNullSafe(F.col("to_status")), F.col("extracted_at")).otherwise(F.col("updated_at"))
    hours = F.timestamp_diff("MICROSECOND", F.col("since"), until) / F.lit(3.6e9)
    return moves.groupBy("extracted_at", "from_status", "to_status").agg(
        F.count(F.lit(1)).alias("order_count"), F.avg(hours).alias("average_hours")
    )


def products_bought_together(items: DataFrame, orders: DataFrame, products: DataFrame, min_orders: int = 10) -> DataFrame:
    """Pairs of products that share at least ``min_orders`` orders not cancelled, with their lift.

    A product counts once per order.  Pairs are made within one order, whose
    number of lines does not grow with the shop, and only of products that are
    in enough orders themselves.
    """
    baskets = stored(
        items.join(orders.where(not_cancelled()).select("order_id"), "order_id")
        .join(products.select("product_id"), "product_id").select("order_id", "product_id").distinct(),
        "baskets",
    )
    single = stored(
        baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders), "frequent-products"
    )
    frequent = baskets.join(single.select("product_id"), "product_id")
    one = frequent.select("order_id", F.col("product_id").alias("product_id_a"))
    two = frequent.select("order_id", F.col("product_id").alias("product_id_b"))
    pairs = (
        one.join(two, "order_id").where("product_id_a < product_id_b")
        .groupBy("product_id_a", "product_id_b").agg(F.count(F.lit(1)).alias("order_count")).where(F.col("order_count") >= min_orders)
    )
    all_orders = baskets.agg(F.count_distinct("order_id")).first()[0]
    return (
        pairs.join(single.select(F.col("product_id").alias("product_id_a"), F.col("orders").alias("order_count_a")), "product_id_a")
        .join(single.select(F.col("product_id").alias("product_id_b"), F.col("orders").alias("order_count_b")), "product_id_b")
        .select(
            "product_id_a", "product_id_b", "order_count", "order_count_a", "order_count_b",
            (F.col("order_count").cast("double") * all_orders / (F.col("order_count_a") * F.col("order_count_b"))).alias("lift"),
        )
    )


def revenue_dashboard_monthly(daily: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly revenue with the year so far, the same month a year before, and the month's new customers.

    ``daily`` is daily revenue and ``customers`` the customer dimension.  There
    is a row for every month with a revenue day; a month without one counts for
    nothing in the sums and has no figure a year later.  After the first
    grouping there is one row per month, so the windows are small at any size.
    """
    months = daily.groupBy(month_start("revenue_date").alias("revenue_month")).agg(
        *[F.sum(c).alias(c) for c in ("order_count", "paid_order_count")],
        *[F.sum(c).cast("decimal(28,2)").alias(c) for c in ("gross_order_amount", "net_revenue")],
    )
    so_far = Window.partitionBy(F.year("revenue_month")).orderBy("revenue_month")
    # Months are counted from year 0, so the frame finds exactly the month 12 before, or nothing.
    number = F.year("revenue_month") * 12 + F.month("revenue_month")
    year_before = Window.orderBy(number).rangeBetween(-12, -12)
    new = (
        customers.where("first_order_date IS NOT NULL").groupBy(month_start("first_order_date").alias("revenue_month"))
        .agg(F.count(F.lit(1)).alias("new_customers"))
    )
    return months.select(
        "*",
        divide_half_away(F.col("net_revenue"), F.col("paid_order_count"), 6).alias("average_paid_order_value"),
        F.sum("net_revenue").over(so_far).cast("decimal(38,2)").alias("net_revenue_year_to_date"),
        F.max("net_revenue").over(year_before).alias("net_revenue_year_before"),
    ).join(new, "revenue_month", "left").withColumn("new_customers", F.coalesce("new_customers", F.lit(0).cast("long")))
