"""Sales by month, country, segment and product category with every subtotal, for dashboards that only filter."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions import month_start
from martforge.operators.marts import not_cancelled
from martforge.plans.models import ShopModels
from martforge.plans.shop_sql import over_models
from martforge.sources.storage import stored

DIMENSIONS = ("order_month", "country_code", "customer_segment", "product_category")
CATEGORY = "product_category"
MONEY_SUMS = ("line_amount", "gross_margin")


def _sums() -> list:
    return [F.sum(c).cast("decimal(28,2)").alias(c) for c in MONEY_SUMS]


def _subtotals(rows: DataFrame, always: tuple[str, ...]) -> DataFrame:
    """All selections of the other dimensions together with those in ``always``."""
    others = [d for d in DIMENSIONS if d != CATEGORY]
    sets = [[*chosen, *always] for n in range(len(others) + 1) for chosen in combinations(others, n)]
    dimensions = [*others, *always]
    names = F.concat_ws(",", *[F.when(F.grouping(d) == 0, d) for d in dimensions])
    found = rows.groupingSets(sets, *dimensions).agg(
        names.alias("grouped_by"), *_sums(), F.sum("order_count").alias("order_count"), F.count_distinct("customer_id").alias("customer_count")
    )
    category = F.col(CATEGORY) if always else F.lit(None).cast("string").alias(CATEGORY)
    return found.select("grouped_by", *others, category, *MONEY_SUMS, "order_count", "customer_count")


def sales_cube(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sums, orders and customers for each of the 16 selections of ``DIMENSIONS`` and each combination of values.

    Sixteen subtotals of every order line would be sixteen times the lines.  An
    order has one month and one customer, so lines are first added up by order
    and category, then by customer and month; only those few rows are expanded.
    An order with several categories counts once wherever the category is left
    out, so these subtotals start from whole orders.
    """
    sold = lines.where(not_cancelled()).join(products.select("product_id", CATEGORY), "product_id")
    order = ("order_id", "customer_id", month_start("order_date").alias("order_month"))
    by_category = stored(sold.groupBy(*order, CATEGORY).agg(*_sums()), "sales-by-order")
    whole = by_category.groupBy("order_id", "customer_id", "order_month").agg(*_sums())
    people = customers.select("customer_id", "country_code", "customer_segment")

    def by_customer(orders: DataFrame, *more: str) -> DataFrame:
        months = orders.groupBy("customer_id", "order_month", *more).agg(*_sums(), F.count(F.lit(1)).alias("order_count"))
        return months.join(people, "customer_id", "left")

    return _subtotals(by_customer(whole), ()).unionByName(_subtotals(by_customer(by_category, CATEGORY), (CATEGORY,)))


def sales_cube_with_subtotals(spark: SparkSession, location: str) -> DataFrame:
    """The sales cube over all order lines."""
    m = ShopModels(spark, location)
    return sales_cube(m.fct_order_items, m.dim_customers, m.dim_products)


SALES_CUBE_SQL = over_models(
    """
, s as (
  select date_trunc('month', i.order_date)::date as order_month, c.country_code, c.customer_segment, p.product_category,
         i.line_amount, i.gross_margin, i.order_id, i.customer_id
  from fct_order_items i join dim_products p using (product_id) left join dim_customers c on c.customer_id = i.customer_id
  where i.order_status <> 'cancelled'
)
select concat_ws(',', case when grouping(order_month) = 0 then 'order_month' end, case when grouping(country_code) = 0 then 'country_code' end,
                 case when grouping(customer_segment) = 0 then 'customer_segment' end,
                 case when grouping(product_category) = 0 then 'product_category' end) as grouped_by,
       order_month, country_code, customer_segment, product_category, sum(line_amount)::decimal(28,2) as line_amount,
       sum(gross_margin)::decimal(28,2) as gross_margin, count(distinct order_id)::bigint as order_count,
       count(distinct customer_id)::bigint as customer_count
from s group by cube (order_month, country_code, customer_segment, product_category)
"""
)
