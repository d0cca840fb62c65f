"""The staged models and order facts written as plain SQL (DuckDB dialect).

These are an independent statement of what the DataFrame jobs compute, over
the raw tables registered as views under their own names.  Tests run them in
DuckDB and compare row for row.  Money stays exact: amounts are built with
decimal multiplication only, since DuckDB divides decimals as doubles.
"""

# Staged relations, the order-grain intermediates and the marts, as CTEs.
SHOP_MODELS_CTES = """
with stg_customers as (
    select customer_id,
           trim(first_name, ' ') as first_name,
           trim(last_name, ' ') as last_name,
           lower(trim(email, ' ')) as email,
           upper(trim(country_code, ' ')) as country_code,
           created_at, updated_at, _loaded_at
    from shop_customers
),
stg_orders as (
    select order_id, customer_id,
           lower(trim(status, ' ')) as order_status,
           order_date, created_at, updated_at, _loaded_at
    from shop_orders
    where order_date >= date '2024-01-01'
),
stg_order_items as (
    select order_item_id, order_id, product_id, quantity, unit_price_cents,
           (unit_price_cents::decimal(38,0) * 0.01)::decimal(18,2) as unit_price,
           (quantity::decimal(38,0) * unit_price_cents::decimal(38,0) * 0.01)::decimal(18,2) as line_amount,
           _loaded_at
    from shop_order_items
),
stg_products as (
    select product_id,
           trim(product_name, ' ') as product_name,
           lower(trim(category, ' ')) as product_category,
           (unit_cost_cents::decimal(38,0) * 0.01)::decimal(18,2) as unit_cost,
           created_at, updated_at, _loaded_at
    from shop_products
),
stg_payments as (
    select payment_id, order_id,
           lower(trim(payment_method, ' ')) as payment_method,
           lower(trim(payment_status, ' ')) as payment_status,
           (amount_cents::decimal(38,0) * 0.01)::decimal(18,2) as payment_amount,
           paid_at, _loaded_at
    from shop_payments
),
order_item_aggregates as (
    select order_id,
           count(*)::bigint as line_count,
           sum(quantity)::bigint as item_quantity,
           sum(line_amount)::decimal(28,2) as gross_order_amount
    from stg_order_items
    group by order_id
),
order_payment_aggregates as (
    select order_id,
           coalesce(sum(payment_amount) filter (where payment_status = 'succeeded'), 0)::decimal(28,2) as paid_amount,
           coalesce(sum(payment_amount) filter (where payment_status = 'refunded'), 0)::decimal(28,2) as refunded_amount,
           max(paid_at) filter (where payment_status = 'succeeded') as last_paid_at,
           (count(*) filter (where payment_status = 'failed'))::bigint as failed_payment_count
    from stg_payments
    group by order_id
),
orders_enriched as (
    select o.order_id, o.customer_id, o.order_status, o.order_date, o.created_at, o.updated_at,
           coalesce(i.line_count, 0)::bigint as line_count,
           coalesce(i.item_quantity, 0)::bigint as item_quantity,
           coalesce(i.gross_order_amount, 0)::decimal(28,2) as gross_order_amount,
           coalesce(p.paid_amount, 0)::decimal(28,2) as paid_amount,
           coalesce(p.refunded_amount, 0)::decimal(28,2) as refunded_amount,
           (coalesce(p.paid_amount, 0) - coalesce(p.refunded_amount, 0))::decimal(29,2) as net_paid_amount,
           p.last_paid_at,
           coalesce(p.failed_payment_count, 0)::bigint as failed_payment_count,
           o.order_status in ('paid', 'shipped', 'completed') as is_paid_order
    from stg_orders o
    left join order_item_aggregates i on i.order_id = o.order_id
    left join order_payment_aggregates p on p.order_id = o.order_id
),
fct_orders as (
    select order_id, customer_id, order_status, order_date, created_at, updated_at,
           line_count, item_quantity,
           gross_order_amount::decimal(18,2) as gross_order_amount,
           paid_amount::decimal(18,2) as paid_amount,
           refunded_amount::decimal(18,2) as refunded_amount,
           net_paid_amount::decimal(18,2) as net_paid_amount,
           last_paid_at, failed_payment_count, is_paid_order
    from orders_enriched
),
fct_order_items as (
    select i.order_item_id, i.order_id, o.customer_id, i.product_id, o.order_date, o.order_status,
           i.quantity, i.unit_price, p.unit_cost, i.line_amount,
           (i.quantity::decimal(38,0) * p.unit_cost)::decimal(18,2) as line_cost,
           (i.line_amount - i.quantity::decimal(38,0) * p.unit_cost)::decimal(18,2) as gross_margin
    from stg_order_items i
    join stg_orders o on o.order_id = i.order_id
    join stg_products p on p.product_id = i.product_id
),
customer_order_metrics as (
    select customer_id,
           min(order_date) as first_order_date,
           max(order_date) as most_recent_order_date,
           count(*)::bigint as lifetime_order_count,
           sum(net_paid_amount)::decimal(38,2) as lifetime_value
    from orders_enriched
    where order_status is not null and order_status <> 'cancelled'
    group by customer_id
),
dim_customers as (
    select c.customer_id, c.first_name, c.last_name,
           c.first_name || ' ' || c.last_name as customer_name,
           c.email, c.country_code, c.created_at,
           m.first_order_date, m.most_recent_order_date,
           coalesce(m.lifetime_order_count, 0)::bigint as lifetime_order_count,
           coalesce(m.lifetime_value, 0)::decimal(18,2) as lifetime_value,
           case when coalesce(m.lifetime_value, 0) >= 200 then 'high_value'
                when coalesce(m.lifetime_value, 0) > 0 then 'active'
                else 'prospect' end as customer_segment
    from stg_customers c
    left join customer_order_metrics m on m.customer_id = c.customer_id
),
dim_products as (
    select product_id, product_name, product_category, unit_cost, created_at, updated_at
    from stg_products
),
daily_revenue as (
    select order_date as revenue_date,
           count(*)::bigint as order_count,
           (count(*) filter (where is_paid_order))::bigint as paid_order_count,
           sum(gross_order_amount)::decimal(18,2) as gross_order_amount,
           sum(net_paid_amount)::decimal(18,2) as net_revenue,
           case when count(*) filter (where is_paid_order) = 0 then null
                else (sign(sum(net_paid_amount)) *
                      ((2 * abs((sum(net_paid_amount) * 100)::bigint) * 10000
                        + count(*) filter (where is_paid_order))
                       // (2 * count(*) filter (where is_paid_order))))::decimal(24,0)
                     * 0.000001 end::decimal(24,6) as average_paid_order_value
    from fct_orders
    where order_status is not null and order_status <> 'cancelled'
    group by order_date
)
"""


def over_models(select: str) -> str:
    """A query over the shop's model CTEs."""
    return SHOP_MODELS_CTES + select
