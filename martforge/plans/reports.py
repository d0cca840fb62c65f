"""Report jobs of ``(spark, location)`` over current data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators import reports
from martforge.operators.staging import stg_orders
from martforge.plans.models import ShopModels
from martforge.plans.shop_sql import over_models
from martforge.schemas import RAW_TABLES

DEFAULT_AS_OF_DATE = dt.date(2026, 1, 3)


def product_category_margin_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Monthly revenue, cost and margin per product category, orders not cancelled."""
    m = ShopModels(spark, location)
    return reports.product_category_margin_monthly(m.stg_order_items, m.stg_orders, m.stg_products)


def top_products_by_margin(spark: SparkSession, location: str) -> DataFrame:
    """The 20 products with the largest total gross margin."""
    m = ShopModels(spark, location)
    return reports.top_products_by_margin(m.stg_order_items, m.stg_orders, m.stg_products)


def negative_margin_products(spark: SparkSession, location: str) -> DataFrame:
    """Products sold below current cost."""
    m = ShopModels(spark, location)
    return reports.negative_margin_products(m.stg_order_items, m.stg_orders, m.stg_products)


def payment_method_mix_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Monthly successful payments per method."""
    return reports.payment_method_mix_monthly(ShopModels(spark, location).stg_payments)


def failed_payment_rate_by_method(spark: SparkSession, location: str) -> DataFrame:
    """Failure rate of payment attempts per method."""
    return reports.failed_payment_rate_by_method(ShopModels(spark, location).stg_payments)


def daily_cash_received(spark: SparkSession, location: str) -> DataFrame:
    """Cash received and refunded per day of payment."""
    return reports.daily_cash_received(ShopModels(spark, location).stg_payments)


def refund_summary_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Refunds per order month."""
    return reports.refund_summary_monthly(ShopModels(spark, location).fct_orders)


def payment_gross_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Paid orders whose payments fall short of or exceed their lines, per month."""
    return reports.payment_gross_reconciliation(ShopModels(spark, location).fct_orders)


def customer_cohort_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Revenue by first-order cohort and months since."""
    return reports.customer_cohort_revenue(ShopModels(spark, location).fct_orders)


def repeat_customer_rate_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Returning and first-time paying customers per month."""
    return reports.repeat_customer_rate_monthly(ShopModels(spark, location).fct_orders)


def revenue_by_country_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Monthly revenue per customer country."""
    m = ShopModels(spark, location)
    return reports.revenue_by_country_monthly(m.fct_orders, m.dim_customers)


def customer_segment_summary(spark: SparkSession, location: str) -> DataFrame:
    """Customers and lifetime value per segment and country."""
    return reports.customer_segment_summary(ShopModels(spark, location).dim_customers)


def top_customers_by_value(spark: SparkSession, location: str) -> DataFrame:
    """The 100 customers with the highest lifetime value."""
    return reports.top_customers_by_value(ShopModels(spark, location).dim_customers)


def orders_by_status_group(spark: SparkSession, location: str) -> DataFrame:
    """Monthly orders per status group of the status lookup."""
    m = ShopModels(spark, location)
    return reports.orders_by_status_group(m.stg_orders, m.raw("order_status_seed"))


def stale_open_orders(
    spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF_DATE, max_age_days: int = 14
) -> DataFrame:
    """Orders still open two weeks or more after their order date."""
    m = ShopModels(spark, location)
    return reports.stale_open_orders(m.stg_orders, m.raw("order_status_seed"), as_of, max_age_days)


def late_loaded_orders(spark: SparkSession, location: str, lookback_days: int = 3) -> DataFrame:
    """Orders that arrived too late for the daily revenue lookback."""
    return reports.late_loaded_orders(ShopModels(spark, location).stg_orders, lookback_days)


def approx_monthly_paying_customers(spark: SparkSession, location: str) -> DataFrame:
    """Approximate distinct paying customers per month."""
    return reports.approx_monthly_paying_customers(ShopModels(spark, location).fct_orders)


def approx_order_value_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate gross order value quantiles per month."""
    return reports.approx_order_value_quantiles(ShopModels(spark, location).fct_orders)


# The same reports stated in SQL over the model CTEs, for comparison in tests.
PRODUCT_CATEGORY_MARGIN_MONTHLY_SQL = over_models(
    """
select date_trunc('month', f.order_date)::date as order_month, p.product_category,
       count(*)::bigint as line_count, sum(f.quantity)::bigint as quantity,
       sum(f.line_amount)::decimal(28,2) as revenue, sum(f.line_cost)::decimal(28,2) as cost,
       sum(f.gross_margin)::decimal(28,2) as margin
from fct_order_items f join dim_products p using (product_id)
where f.order_status is not null and f.order_status <> 'cancelled'
group by 1, 2
"""
)
TOP_PRODUCTS_BY_MARGIN_SQL = over_models(
    """
select (row_number() over (order by total_margin desc, product_id))::int as product_rank,
       product_id, product_name, total_margin, line_count
from (
    select f.product_id, p.product_name, sum(f.gross_margin)::decimal(28,2) as total_margin,
           count(*)::bigint as line_count
    from fct_order_items f join dim_products p using (product_id)
    where f.order_status is not null and f.order_status <> 'cancelled'
    group by 1, 2
) t
qualify product_rank <= 20
"""
)
NEGATIVE_MARGIN_PRODUCTS_SQL = over_models(
    """
select f.product_id, p.product_name, count(*)::bigint as loss_lines, sum(f.quantity)::bigint as loss_quantity,
       sum(f.gross_margin)::decimal(28,2) as total_loss
from fct_order_items f join dim_products p using (product_id)
where f.order_status is not null and f.order_status <> 'cancelled' and f.gross_margin < 0
group by 1, 2
"""
)
PAYMENT_METHOD_MIX_MONTHLY_SQL = over_models(
    """
select date_trunc('month', paid_at)::date as paid_month, payment_method,
       count(*)::bigint as payment_count, sum(payment_amount)::decimal(28,2) as amount
from stg_payments where payment_status = 'succeeded' and paid_at is not null
group by 1, 2
"""
)
FAILED_PAYMENT_RATE_BY_METHOD_SQL = over_models(
    """
select payment_method, count(*)::bigint as attempts,
       (count(*) filter (where payment_status = 'failed'))::bigint as failed,
       (count(*) filter (where payment_status = 'failed'))::double / count(*) as failure_rate
from stg_payments where payment_status in ('succeeded', 'failed')
group by 1
"""
)
DAILY_CASH_RECEIVED_SQL = over_models(
    """
select paid_at::date as paid_date,
       coalesce(sum(payment_amount) filter (where payment_status = 'succeeded'), 0)::decimal(28,2) as received,
       coalesce(sum(payment_amount) filter (where payment_status = 'refunded'), 0)::decimal(28,2) as refunded,
       (coalesce(sum(payment_amount) filter (where payment_status = 'succeeded'), 0)
        - coalesce(sum(payment_amount) filter (where payment_status = 'refunded'), 0))::decimal(29,2) as net_cash,
       count(*)::bigint as payment_count
from stg_payments where paid_at is not null and payment_status in ('succeeded', 'refunded')
group by 1
"""
)
REFUND_SUMMARY_MONTHLY_SQL = over_models(
    """
select date_trunc('month', order_date)::date as order_month, count(*)::bigint as order_count,
       (count(*) filter (where refunded_amount > 0))::bigint as refunded_order_count,
       sum(paid_amount)::decimal(28,2) as paid_amount, sum(refunded_amount)::decimal(28,2) as refunded_amount
from fct_orders where order_status is not null and order_status <> 'cancelled'
group by 1
"""
)
PAYMENT_GROSS_RECONCILIATION_SQL = over_models(
    """
select date_trunc('month', order_date)::date as order_month, count(*)::bigint as order_count,
       (count(*) filter (where paid_amount = gross_order_amount))::bigint as exact_count,
       (count(*) filter (where paid_amount < gross_order_amount))::bigint as underpaid_count,
       (count(*) filter (where paid_amount > gross_order_amount))::bigint as overpaid_count,
       coalesce(sum(gross_order_amount - paid_amount) filter (where paid_amount < gross_order_amount), 0)::decimal(28,2)
           as shortfall,
       coalesce(sum(paid_amount - gross_order_amount) filter (where paid_amount > gross_order_amount), 0)::decimal(28,2)
           as excess
from fct_orders where is_paid_order
group by 1
"""
)
CUSTOMER_COHORT_REVENUE_SQL = over_models(
    """
, q as (
    select customer_id, date_trunc('month', order_date)::date as m, net_paid_amount
    from fct_orders
    where customer_id is not null and order_status is not null and order_status <> 'cancelled'
), c as (select customer_id, min(m) as cohort_month from q group by 1)
select c.cohort_month,
       ((year(q.m) - year(c.cohort_month)) * 12 + month(q.m) - month(c.cohort_month))::int as months_since,
       count(distinct q.customer_id)::bigint as customers, count(*)::bigint as order_count,
       sum(q.net_paid_amount)::decimal(28,2) as net_revenue
from q join c using (customer_id)
group by 1, 2
"""
)
REPEAT_CUSTOMER_RATE_MONTHLY_SQL = over_models(
    """
, p as (
    select distinct customer_id, date_trunc('month', order_date)::date as m
    from fct_orders where is_paid_order and customer_id is not null
), f as (select customer_id, min(m) as first_m from p group by 1)
select p.m as order_month, count(*)::bigint as paying_customers,
       (count(*) filter (where p.m > f.first_m))::bigint as returning_customers,
       (count(*) filter (where p.m = f.first_m))::bigint as new_customers
from p join f using (customer_id)
group by 1
"""
)
REVENUE_BY_COUNTRY_MONTHLY_SQL = over_models(
    """
select date_trunc('month', o.order_date)::date as order_month, c.country_code,
       count(*)::bigint as order_count, sum(o.net_paid_amount)::decimal(28,2) as net_revenue
from fct_orders o left join dim_customers c on c.customer_id = o.customer_id
where o.order_status is not null and o.order_status <> 'cancelled'
group by 1, 2
"""
)
CUSTOMER_SEGMENT_SUMMARY_SQL = over_models(
    """
select customer_segment, country_code, count(*)::bigint as customers,
       sum(lifetime_value)::decimal(28,2) as lifetime_value, sum(lifetime_order_count)::bigint as lifetime_order_count
from dim_customers group by 1, 2
"""
)
TOP_CUSTOMERS_BY_VALUE_SQL = over_models(
    """
select (row_number() over (order by lifetime_value desc, customer_id))::int as customer_rank,
       customer_id, customer_name, country_code, lifetime_order_count, lifetime_value, customer_segment
from dim_customers
qualify customer_rank <= 100
"""
)
ORDERS_BY_STATUS_GROUP_SQL = over_models(
    """
select date_trunc('month', o.order_date)::date as order_month, s.status_group,
       count(*)::bigint as order_count, (count(*) filter (where s.is_terminal))::bigint as terminal_order_count
from stg_orders o left join order_status_seed s on s.order_status = o.order_status
group by 1, 2
"""
)
STALE_OPEN_ORDERS_SQL = over_models(
    """
select o.order_id, o.customer_id, o.order_status, s.status_group, o.order_date,
       (date '2026-01-03' - o.order_date)::int as age_days
from stg_orders o join order_status_seed s on s.order_status = o.order_status
where not s.is_terminal and o.order_date <= date '2026-01-03' - 14
"""
)
LATE_LOADED_ORDERS_SQL = over_models(
    """
select order_date, count(*)::bigint as order_count,
       (count(*) filter (where order_date < _loaded_at::date - 4))::bigint as late_order_count,
       max(_loaded_at::date - order_date) filter (where order_date < _loaded_at::date - 4)::int as max_delay_days
from stg_orders
group by 1
having count(*) filter (where order_date < _loaded_at::date - 4) > 0
"""
)


def payment_latency_by_method(spark: SparkSession, location: str) -> DataFrame:
    """Hours from order creation to first successful payment, per payment method."""
    m = ShopModels(spark, location)
    return reports.payment_latency_by_method(m.stg_orders, m.stg_payments)


def lapsed_customers_by_segment(
    spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF_DATE, lapsed_after_days: int = 90
) -> DataFrame:
    """Customers who ordered before but not in the last 90 days, per segment and country."""
    return reports.lapsed_customers_by_segment(ShopModels(spark, location).dim_customers, as_of, lapsed_after_days)


LAPSED_CUSTOMERS_BY_SEGMENT_SQL = over_models(
    """
select customer_segment, country_code, count(*)::bigint as lapsed_customers,
       sum(lifetime_value)::decimal(28,2) as lifetime_value,
       avg(date '2026-01-03' - most_recent_order_date)::double as avg_days_away
from dim_customers
where most_recent_order_date is not null and date '2026-01-03' - most_recent_order_date >= 90
group by 1, 2
"""
)


def category_refund_rate_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Refund rate per product category and order month, to find categories with quality problems."""
    m = ShopModels(spark, location)
    return reports.category_refund_rate_monthly(m.fct_orders, m.stg_order_items, m.stg_products)


CATEGORY_REFUND_RATE_MONTHLY_SQL = over_models(
    """
, c as (
  select order_id, product_category, sum(line_amount) as amount
  from stg_order_items join stg_products using (product_id) group by 1, 2
), s as (
  select *, sum(amount) over (partition by order_id) as total from c
)
select date_trunc('month', order_date)::date as order_month, product_category,
       sum(paid_amount::double * (amount::double / total::double)) as paid_amount,
       sum(refunded_amount::double * (amount::double / total::double)) as refunded_amount,
       sum(refunded_amount::double * (amount::double / total::double))
         / nullif(sum(paid_amount::double * (amount::double / total::double)), 0) as refund_rate
from s join fct_orders using (order_id)
where total > 0 and order_status <> 'cancelled'
group by 1, 2
"""
)


def load_volume_anomalies(spark: SparkSession, location: str) -> DataFrame:
    """Days on which a raw table received unusually few or many rows."""
    m = ShopModels(spark, location)
    return reports.load_volume_anomalies({t: m.raw(t).select("_loaded_at") for t in RAW_TABLES})


def _load_volume_sql() -> str:
    days = " union all ".join(
        f"select '{t}' as table_name, _loaded_at::date as load_date, count(*)::bigint as n from {t} group by 2" for t in RAW_TABLES
    )
    return f"""
with n as ({days}),
b as (select table_name, unnest(generate_series(min(load_date), max(load_date), interval 1 day))::date as load_date
      from n group by 1),
c as (select table_name, load_date, coalesce(n, 0) as row_count from b left join n using (table_name, load_date)),
a as (select *, avg(row_count) over (partition by table_name order by load_date rows between 7 preceding and 1 preceding)
        as trailing_average from c)
select table_name, load_date, row_count, trailing_average,
       case when row_count < trailing_average / 2 then 'low' when row_count > trailing_average * 2 then 'high'
            else 'normal' end as status
from a
"""


LOAD_VOLUME_ANOMALIES_SQL = _load_volume_sql()


def order_status_transitions(spark: SparkSession, location: str) -> DataFrame:
    """Orders per pair of statuses between consecutive extracts of the order table."""
    raw = ShopModels(spark, location).raw("shop_orders_extracts")
    staged = stg_orders(raw.withColumn("_loaded_at", F.col("extracted_at")))
    return reports.order_status_transitions(staged.withColumnRenamed("_loaded_at", "extracted_at"), raw)


ORDER_STATUS_TRANSITIONS_SQL = """
with s as (
  select extracted_at, order_id, lower(trim(status, ' ')) as st, updated_at
  from shop_orders_extracts where order_date >= date '2024-01-01'
), l as (
  select extracted_at, lag(extracted_at) over (order by extracted_at) as before
  from (select distinct extracted_at from shop_orders_extracts)
)
select b.extracted_at, a.st as from_status, b.st as to_status, count(*)::bigint as order_count,
       avg(date_diff('microsecond', a.updated_at,
           case when a.st is not distinct from b.st then b.extracted_at else b.updated_at end) / 3.6e9) as average_hours
from s b join l using (extracted_at) join s a on a.extracted_at = l.before and a.order_id = b.order_id
group by 1, 2, 3
"""


def products_bought_together(spark: SparkSession, location: str, min_orders: int = 10) -> DataFrame:
    """Pairs of products often bought in one order, for recommendations and bundles."""
    m = ShopModels(spark, location)
    return reports.products_bought_together(m.stg_order_items, m.stg_orders, m.stg_products, min_orders)


PRODUCTS_BOUGHT_TOGETHER_SQL = over_models(
    """
, b as (select distinct order_id, product_id from fct_order_items where order_status <> 'cancelled'),
s as (select product_id, count(*) as n from b group by 1)
select x.product_id as product_id_a, y.product_id as product_id_b, count(*)::bigint as order_count,
       any_value(sx.n)::bigint as order_count_a, any_value(sy.n)::bigint as order_count_b,
       count(*)::double * (select count(distinct order_id) from b) / (any_value(sx.n) * any_value(sy.n)) as lift
from b x join b y on x.order_id = y.order_id and x.product_id < y.product_id
join s sx on sx.product_id = x.product_id join s sy on sy.product_id = y.product_id
group by 1, 2 having count(*) >= 10
"""
)


def revenue_dashboard_monthly(spark: SparkSession, location: str) -> DataFrame:
    """The feed of the executive revenue dashboard, one row per month."""
    m = ShopModels(spark, location)
    return reports.revenue_dashboard_monthly(m.daily_revenue, m.dim_customers)


REVENUE_DASHBOARD_MONTHLY_SQL = over_models(
    """
, m as (
  select date_trunc('month', revenue_date)::date as revenue_month, sum(order_count)::bigint as order_count,
         sum(paid_order_count)::bigint as paid_order_count, sum(gross_order_amount)::decimal(28,2) as gross_order_amount,
         sum(net_revenue)::decimal(28,2) as net_revenue
  from daily_revenue group by 1
)
select m.*,
       case when paid_order_count > 0 then
         (sign(net_revenue) * ((2 * abs((net_revenue * 100)::hugeint) * 10000 + paid_order_count) // (2 * paid_order_count)))::decimal(24,0)
         * 0.000001 end::decimal(24,6) as average_paid_order_value,
       (select sum(net_revenue) from m y where year(y.revenue_month) = year(m.revenue_month)
          and y.revenue_month <= m.revenue_month)::decimal(38,2) as net_revenue_year_to_date,
       (select net_revenue from m y where y.revenue_month = m.revenue_month - interval 1 year) as net_revenue_year_before,
       (select count(*) from dim_customers where date_trunc('month', first_order_date) = m.revenue_month)::bigint as new_customers
from m
"""
)
