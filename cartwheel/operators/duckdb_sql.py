"""Independent DuckDB statements of what the deterministic jobs return.

Each constant is a complete query over the raw tables registered as views
under their own names (``shop_orders``, ``order_items`` ...).  The tests run
them in DuckDB and compare with the Spark jobs; they state the expected
result in plain SQL, without sharing any code with the Spark plans.
"""

ORDER_ITEM_ROLLUP_SQL = """
SELECT order_id,
       count(order_item_id) AS item_count,
       CAST(sum(price) AS DECIMAL(38,2)) AS total_price,
       CAST(sum(freight_value) AS DECIMAL(38,2)) AS total_freight,
       min({'k': order_item_id, 's': seller_id}).s AS seller_id
FROM order_items
GROUP BY order_id
"""

ORDER_PAYMENT_ROLLUP_SQL = """
SELECT order_id,
       CAST(sum(payment_value) AS DECIMAL(38,2)) AS payment_value,
       min(CASE WHEN payment_type IS NOT NULL
                THEN {'k': payment_sequential, 't': payment_type} END).t AS payment_type,
       CAST(max(payment_installments) AS INTEGER) AS installments
FROM order_payments
GROUP BY order_id
"""

ORDER_REVIEW_ROLLUP_SQL = """
SELECT order_id, avg(CAST(review_score AS DOUBLE)) AS avg_review_score
FROM order_reviews
GROUP BY order_id
"""

ORDER_TOTALS_SQL = """
SELECT order_id, CAST(sum(price) + sum(freight_value) AS DECIMAL(38,2)) AS amount_due
FROM order_items
GROUP BY order_id
"""

FACT_ORDERS_SQL = f"""
WITH i AS ({ORDER_ITEM_ROLLUP_SQL}),
     p AS ({ORDER_PAYMENT_ROLLUP_SQL}),
     r AS ({ORDER_REVIEW_ROLLUP_SQL}),
     base AS (
  SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp,
         o.order_approved_at, o.order_delivered_carrier_date,
         o.order_delivered_customer_date, o.order_estimated_delivery_date,
         c.customer_unique_id, c.customer_state, c.customer_city,
         i.item_count, i.total_price, i.total_freight, i.seller_id,
         p.payment_value, p.payment_type, p.installments,
         r.avg_review_score
  FROM shop_orders o
  JOIN shop_customers c ON c.customer_id = o.customer_id
  LEFT JOIN i ON i.order_id = o.order_id
  LEFT JOIN p ON p.order_id = o.order_id
  LEFT JOIN r ON r.order_id = o.order_id
  WHERE o.order_status IN ('delivered', 'shipped'))
SELECT *,
       strftime(order_purchase_timestamp, '%Y-%m') AS order_month,
       CAST(year(order_purchase_timestamp) AS INTEGER) AS order_year,
       CAST(quarter(order_purchase_timestamp) AS INTEGER) AS order_quarter,
       CAST(floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp))
                  / 86400000000.0) AS INTEGER) AS delivery_days,
       CAST(total_freight AS DOUBLE) / nullif(CAST(total_price AS DOUBLE), 0) AS freight_ratio,
       CASE WHEN order_status = 'delivered' THEN 1 ELSE 0 END AS is_delivered
FROM base
"""

MONTHLY_REVENUE_SQL = f"""
WITH fact AS ({FACT_ORDERS_SQL}),
m AS (
  SELECT order_month,
         count(DISTINCT order_id) AS order_count,
         count(DISTINCT customer_unique_id) AS unique_customers,
         CAST(coalesce(sum(payment_value), 0) AS DECIMAL(38,2)) AS gmv,
         avg(CAST(payment_value AS DOUBLE)) AS avg_order_value,
         avg(avg_review_score) AS avg_review,
         avg(CAST(total_freight AS DOUBLE)) AS avg_freight
  FROM fact WHERE is_delivered = 1 GROUP BY order_month)
SELECT *,
       lag(gmv) OVER (ORDER BY order_month) AS gmv_lag1,
       CASE WHEN lag(gmv) OVER (ORDER BY order_month) <> 0
            THEN (CAST(gmv AS DOUBLE) - CAST(lag(gmv) OVER (ORDER BY order_month) AS DOUBLE))
                 / CAST(lag(gmv) OVER (ORDER BY order_month) AS DOUBLE) * 100 END AS mom_growth,
       CASE WHEN count(gmv) OVER (ORDER BY order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3
            THEN avg(CAST(gmv AS DOUBLE)) OVER (ORDER BY order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
       END AS gmv_3m_avg
FROM m
"""


def _keyed_monthly(key: str) -> str:
    return f"""
WITH fact AS ({FACT_ORDERS_SQL}),
m AS (
  SELECT order_month, {key},
         count(DISTINCT order_id) AS order_count,
         count(DISTINCT customer_unique_id) AS unique_customers,
         CAST(coalesce(sum(payment_value), 0) AS DECIMAL(38,2)) AS gmv,
         avg(CAST(payment_value AS DOUBLE)) AS avg_order_value
  FROM fact WHERE is_delivered = 1 AND {key} IS NOT NULL GROUP BY order_month, {key})
SELECT *,
       lag(gmv) OVER w AS gmv_lag1,
       CASE WHEN lag(gmv) OVER w <> 0
            THEN (CAST(gmv AS DOUBLE) - CAST(lag(gmv) OVER w AS DOUBLE))
                 / CAST(lag(gmv) OVER w AS DOUBLE) * 100 END AS mom_growth,
       CASE WHEN count(gmv) OVER w3 = 3 THEN avg(CAST(gmv AS DOUBLE)) OVER w3 END AS gmv_3m_avg
FROM m
WINDOW w AS (PARTITION BY {key} ORDER BY order_month),
       w3 AS (PARTITION BY {key} ORDER BY order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


STATE_MONTHLY_REVENUE_SQL = _keyed_monthly("customer_state")
SELLER_MONTHLY_REVENUE_SQL = _keyed_monthly("seller_id")

CATEGORY_MONTHLY_REVENUE_SQL = f"""
WITH fact AS ({FACT_ORDERS_SQL}),
m AS (
  SELECT p.product_category_name, f.order_month,
         CAST(sum(i.price) AS DECIMAL(38,2)) AS revenue,
         CAST(sum(i.freight_value) AS DECIMAL(38,2)) AS freight,
         count(DISTINCT i.order_id) AS order_count
  FROM order_items i
  JOIN fact f ON f.order_id = i.order_id AND f.is_delivered = 1
  JOIN shop_products p ON p.product_id = i.product_id AND p.product_category_name IS NOT NULL
  GROUP BY 1, 2)
SELECT *,
       lag(revenue) OVER w AS revenue_lag1,
       CASE WHEN lag(revenue) OVER w <> 0
            THEN (CAST(revenue AS DOUBLE) - CAST(lag(revenue) OVER w AS DOUBLE))
                 / CAST(lag(revenue) OVER w AS DOUBLE) * 100 END AS mom_growth
FROM m
WINDOW w AS (PARTITION BY product_category_name ORDER BY order_month)
"""

CATEGORY_PROFITABILITY_SQL = """
WITH c AS (
  SELECT p.product_category_name,
         CAST(sum(i.price) AS DECIMAL(38,2)) AS total_revenue,
         CAST(sum(i.freight_value) AS DECIMAL(38,2)) AS total_freight,
         count(DISTINCT i.order_id) AS order_count
  FROM order_items i
  JOIN shop_products p ON p.product_id = i.product_id
  WHERE p.product_category_name IS NOT NULL
  GROUP BY 1)
SELECT *, CAST(total_revenue - total_freight AS DECIMAL(38,2)) AS net_revenue,
       round_even(CAST(total_revenue - total_freight AS DOUBLE)
                  / nullif(CAST(total_revenue AS DOUBLE), 0) * 100 * 10, 0) / 10 AS margin_pct
FROM c
"""

CATEGORY_ANALYSIS_SQL = f"""
WITH c AS ({CATEGORY_PROFITABILITY_SQL})
SELECT *,
       CAST(floor(rank() OVER (ORDER BY total_revenue DESC)
                  + (count(*) OVER (PARTITION BY total_revenue) - 1) / 2.0) AS INTEGER) AS rank,
       round_even(CAST(total_revenue AS DOUBLE) / sum(CAST(total_revenue AS DOUBLE)) OVER () * 100 * 10, 0)
         / 10 AS revenue_share
FROM c
"""

TOP_MARGIN_CATEGORIES_SQL = f"""
SELECT product_category_name, margin_pct, total_revenue
FROM ({CATEGORY_ANALYSIS_SQL})
ORDER BY margin_pct DESC NULLS LAST, total_revenue DESC, product_category_name
LIMIT 5
"""

SELLER_SCORECARD_FULL_SQL = f"""
WITH fact AS ({FACT_ORDERS_SQL}),
s AS (
  SELECT seller_id,
         CAST(coalesce(sum(payment_value), 0) AS DECIMAL(38,2)) AS gmv,
         count(DISTINCT order_id) AS orders,
         avg(avg_review_score) AS avg_review,
         avg(freight_ratio) AS avg_freight_ratio,
         count(DISTINCT customer_unique_id) AS customers
  FROM fact WHERE is_delivered = 1 AND seller_id IS NOT NULL GROUP BY seller_id),
e AS (
  SELECT s.*, d.seller_state,
         CAST(s.gmv AS DOUBLE) / nullif(s.orders, 0) AS avg_order_value,
         CAST(s.gmv AS DOUBLE) * coalesce(s.avg_freight_ratio, 0.12) AS freight_cost_est
  FROM s LEFT JOIN shop_sellers d ON d.seller_id = s.seller_id),
g AS (
  SELECT *, CAST(gmv AS DOUBLE) - freight_cost_est AS net_revenue_est FROM e),
h AS (
  SELECT *, round_even(net_revenue_est / nullif(CAST(gmv AS DOUBLE), 0) * 100 * 10, 0) / 10 AS margin_pct_est
  FROM g)
SELECT seller_id, gmv, orders, avg_review, avg_freight_ratio, customers, seller_state,
       avg_order_value, freight_cost_est, net_revenue_est, margin_pct_est,
       CASE WHEN margin_pct_est IS NULL THEN NULL
            WHEN margin_pct_est <= 20 THEN 'Low'
            WHEN margin_pct_est <= 45 THEN 'Medium'
            ELSE 'High' END AS tier
FROM h
"""

SELLER_SCORECARD_SQL = f"""
SELECT * FROM ({SELLER_SCORECARD_FULL_SQL}) ORDER BY gmv DESC, seller_id LIMIT 50
"""

STATE_FREIGHT_SQL = f"""
WITH fact AS ({FACT_ORDERS_SQL}),
s AS (
  SELECT customer_state,
         count(DISTINCT order_id) AS total_orders,
         avg(CAST(total_freight AS DOUBLE)) AS avg_freight,
         avg(CAST(payment_value AS DOUBLE)) AS avg_order_value,
         avg(CAST(delivery_days AS DOUBLE)) AS avg_delivery_days
  FROM fact WHERE is_delivered = 1 AND customer_state IS NOT NULL GROUP BY customer_state)
SELECT *, round_even(avg_freight / nullif(avg_order_value, 0) * 100 * 10, 0) / 10 AS freight_pct
FROM s
"""

TOP_FREIGHT_STATES_SQL = f"""
SELECT customer_state, freight_pct FROM ({STATE_FREIGHT_SQL})
ORDER BY freight_pct DESC NULLS LAST, customer_state LIMIT 15
"""


def _cohorts(keys: str) -> str:
    k = f"{keys}, " if keys else ""
    kwhere = f"AND {keys} IS NOT NULL" if keys else ""
    kjoin = f"a.{keys} = c.{keys} AND " if keys else ""
    sjoin = f"x.{keys} = s.{keys} AND " if keys else ""
    return f"""
WITH fact AS ({FACT_ORDERS_SQL}),
a AS (SELECT DISTINCT {k}customer_unique_id, CAST(strptime(order_month, '%Y-%m') AS DATE) AS month
      FROM fact WHERE is_delivered = 1 {kwhere}),
c AS (SELECT {k}customer_unique_id, min(month) AS cohort_month FROM a GROUP BY ALL),
x AS (
  SELECT {('a.' + keys + ', ') if keys else ''}c.cohort_month,
         CAST((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month) AS INTEGER) AS period,
         count(*) AS customers
  FROM a JOIN c ON {kjoin}a.customer_unique_id = c.customer_unique_id
  GROUP BY ALL),
s AS (SELECT {k}cohort_month, customers AS cohort_size FROM x WHERE period = 0)
SELECT {('x.' + keys + ', ') if keys else ''}x.cohort_month, x.period, x.customers, s.cohort_size,
       round_even(CAST(x.customers AS DOUBLE) / s.cohort_size * 100 * 10, 0) / 10 AS retention_rate
FROM x JOIN s ON {sjoin}x.cohort_month = s.cohort_month
"""


COHORT_RETENTION_SQL = _cohorts("")
COHORT_RETENTION_BY_STATE_SQL = _cohorts("customer_state")

FREIGHT_ESTIMATE_SQL = """
WITH rates(state, mult) AS (VALUES
  ('SP', 1.0), ('RJ', 1.1), ('MG', 1.2), ('RS', 1.4), ('PR', 1.3), ('SC', 1.35), ('BA', 1.6),
  ('GO', 1.5), ('PE', 1.7), ('CE', 1.75), ('PA', 2.0), ('MA', 1.9), ('AM', 2.2), ('MT', 1.8),
  ('MS', 1.65), ('ES', 1.3), ('RN', 1.85), ('PB', 1.8), ('RO', 2.1), ('AC', 2.4)),
x AS (
  SELECT i.order_id, i.order_item_id, i.seller_id, i.price,
         CAST(i.price AS DOUBLE) * 0.10 * coalesce(CAST(r.mult AS DOUBLE), 1.5) AS est
  FROM order_items i
  LEFT JOIN shop_sellers s ON s.seller_id = i.seller_id
  LEFT JOIN rates r ON r.state = coalesce(s.seller_state, 'SP'))
SELECT order_id, order_item_id, seller_id, price, est
FROM x
"""


def _quintile(k: str) -> str:
    return (
        f"CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, least(5, "
        f"floor((5 * ({k} - 1) + n - 2) / (n - 1.0)))) END AS INTEGER)"
    )


def rfm_metrics_sql(snapshot: str = "2024-06-30 00:00:00") -> str:
    return f"""
WITH fact AS ({FACT_ORDERS_SQL}),
m AS (
  SELECT customer_unique_id, max(order_purchase_timestamp) AS last_order,
         count(DISTINCT order_id) AS frequency,
         CAST(coalesce(sum(payment_value), 0) AS DECIMAL(38,2)) AS monetary
  FROM fact WHERE is_delivered = 1 GROUP BY customer_unique_id),
r AS (
  SELECT *, CAST(floor((epoch_us(TIMESTAMP '{snapshot}') - epoch_us(last_order)) / 86400000000.0)
                 AS INTEGER) AS recency_days
  FROM m)
SELECT *, CASE WHEN recency_days + 1 <> 0
               THEN CAST(monetary AS DOUBLE) * frequency / (recency_days + 1) END AS clv_proxy
FROM r
"""


def rfm_scores_sql(snapshot: str = "2024-06-30 00:00:00") -> str:
    return f"""
WITH m AS ({rfm_metrics_sql(snapshot)}),
k AS (
  SELECT *, count(*) OVER () AS n,
         rank() OVER (ORDER BY recency_days) AS kr,
         row_number() OVER (ORDER BY frequency, customer_unique_id) AS kf,
         row_number() OVER (ORDER BY monetary, customer_unique_id) AS km
  FROM m),
s AS (
  SELECT customer_unique_id, last_order, frequency, monetary, recency_days, clv_proxy,
         CAST(6 - {_quintile('kr')} AS INTEGER) AS r_score,
         {_quintile('kf')} AS f_score,
         {_quintile('km')} AS m_score
  FROM k)
SELECT *, CAST(r_score + f_score + m_score AS INTEGER) AS rfm_score FROM s
"""


def rfm_segments_sql(snapshot: str = "2024-06-30 00:00:00") -> str:
    return f"""
SELECT *, CASE WHEN r_score >= 4 AND f_score >= 4 THEN 'Champions'
               WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal'
               WHEN r_score >= 3 AND f_score <= 2 THEN 'Potential Loyalists'
               WHEN r_score <= 2 AND f_score >= 3 THEN 'At-Risk'
               WHEN r_score = 1 AND f_score = 1 THEN 'Lost'
               ELSE 'Others' END AS segment
FROM ({rfm_scores_sql(snapshot)})
"""


RFM_METRICS_SQL = rfm_metrics_sql()
RFM_SCORES_SQL = rfm_scores_sql()
RFM_SEGMENTS_SQL = rfm_segments_sql()

CUSTOMER_MONETARY_RANK_SQL = f"""
SELECT customer_unique_id, monetary,
       row_number() OVER (ORDER BY monetary DESC, customer_unique_id) AS spend_rank
FROM ({RFM_METRICS_SQL})
"""

SEGMENT_DISTRIBUTION_SQL = f"""
SELECT segment, count(*) AS customers FROM ({RFM_SEGMENTS_SQL}) GROUP BY segment
"""

OVERVIEW_KPIS_SQL = f"""
SELECT (SELECT CAST(sum(gmv) AS DECIMAL(38,2)) FROM ({MONTHLY_REVENUE_SQL})) AS total_gmv,
       (SELECT CAST(sum(order_count) AS BIGINT) FROM ({MONTHLY_REVENUE_SQL})) AS total_orders,
       count(*) AS unique_customers,
       coalesce(100.0 * count(*) FILTER (WHERE frequency > 1) / nullif(count(*), 0), 0) AS repeat_rate
FROM ({RFM_METRICS_SQL})
"""

GROWTH_DIRECTION_SQL = f"""
SELECT order_month, mom_growth,
       CASE WHEN mom_growth >= 0 THEN 'positive' ELSE 'negative' END AS direction
FROM ({MONTHLY_REVENUE_SQL}) WHERE mom_growth IS NOT NULL
"""

MONTHLY_SERIES_SQL = f"""
SELECT CAST(strptime(order_month, '%Y-%m') AS DATE) AS ds, CAST(gmv AS DOUBLE) AS y
FROM ({MONTHLY_REVENUE_SQL})
"""

HOLIDAY_FEATURES_SQL = f"""
SELECT s.ds, s.y, CAST(count(DISTINCT h.holiday_name) AS INTEGER) AS holiday_count
FROM ({MONTHLY_SERIES_SQL}) s
LEFT JOIN holiday_calendar h ON h.holiday_date = s.ds
GROUP BY s.ds, s.y
"""

CHURN_LABEL_SQL = f"""
SELECT customer_unique_id, recency_days,
       CASE WHEN recency_days > 180 THEN 1 ELSE 0 END AS churned
FROM ({RFM_METRICS_SQL})
"""

CHURN_FEATURES_SQL = f"""
WITH fact AS ({FACT_ORDERS_SQL}),
a AS (
  SELECT customer_unique_id,
         avg(CAST(payment_value AS DOUBLE)) AS aov,
         avg(freight_ratio) AS fr,
         avg(avg_review_score) AS avg_review,
         count(DISTINCT order_id) AS n_orders
  FROM fact WHERE is_delivered = 1 GROUP BY customer_unique_id)
SELECT s.*, coalesce(a.aov, CAST(s.monetary AS DOUBLE)) AS avg_order_value,
       coalesce(a.fr, 0.1) AS freight_ratio, a.avg_review, a.n_orders
FROM ({RFM_SEGMENTS_SQL}) s LEFT JOIN a ON a.customer_unique_id = s.customer_unique_id
"""

APPROX_EXACT_MONTHLY_SQL = f"""
SELECT order_month, unique_customers, order_count FROM ({MONTHLY_REVENUE_SQL})
"""

PROFITABILITY_KPIS_SQL = f"""
WITH c AS ({CATEGORY_ANALYSIS_SQL}),
b AS (SELECT product_category_name FROM c WHERE margin_pct IS NOT NULL
      ORDER BY margin_pct DESC, total_revenue DESC, product_category_name LIMIT 1)
SELECT max(margin_pct) AS best_margin, (SELECT * FROM b) AS best_category,
       avg(margin_pct) AS avg_margin, min(margin_pct) AS worst_margin,
       (SELECT count(*) FROM ({SELLER_SCORECARD_SQL}) WHERE tier = 'High') AS high_tier_sellers
FROM c
"""

TOP_SELLERS_SQL = f"""
SELECT seller_id, substr(seller_id, 1, 8) || '...' AS seller, seller_state,
       CASE WHEN gmv IS NULL THEN NULL
            ELSE 'R$' || CASE WHEN round_even(CAST(gmv AS DOUBLE), 0) < 0 THEN '-' ELSE '' END
                 || format('{{:,}}', CAST(abs(round_even(CAST(gmv AS DOUBLE), 0)) AS BIGINT)) END AS gmv,
       orders,
       CAST(CAST(round_even(margin_pct_est, 0) AS BIGINT) AS VARCHAR) || '%' AS margin,
       tier
FROM (SELECT * FROM ({SELLER_SCORECARD_SQL}) ORDER BY gmv DESC, seller_id LIMIT 20)
"""

COHORT_MATRIX_KPIS_SQL = f"""
WITH r AS ({COHORT_RETENTION_SQL}),
latest AS (SELECT DISTINCT cohort_month FROM r ORDER BY cohort_month DESC LIMIT 12)
SELECT (SELECT avg(retention_rate) FROM r WHERE period = 0 AND cohort_month IN (SELECT * FROM latest)) AS m0_avg,
       (SELECT avg(retention_rate) FROM r WHERE period = 1 AND cohort_month IN (SELECT * FROM latest)) AS m1_avg,
       (SELECT avg(retention_rate) FROM r WHERE period = 3 AND cohort_month IN (SELECT * FROM latest)) AS m3_avg
"""

RAW_DATA_QUALITY_CHECKS_SQL = """
SELECT 'orders_unknown_customer' AS check_name, count(*) AS bad_rows FROM shop_orders o
  WHERE NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
UNION ALL SELECT 'orders_without_items', count(*) FROM shop_orders o
  WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)
UNION ALL SELECT 'items_unknown_order', count(*) FROM order_items i
  WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
UNION ALL SELECT 'items_unknown_product', count(*) FROM order_items i
  WHERE NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = i.product_id)
UNION ALL SELECT 'items_unknown_seller', count(*) FROM order_items i
  WHERE NOT EXISTS (SELECT 1 FROM shop_sellers s WHERE s.seller_id = i.seller_id)
UNION ALL SELECT 'payments_unknown_order', count(*) FROM order_payments p
  WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = p.order_id)
UNION ALL SELECT 'reviews_unknown_order', count(*) FROM order_reviews r
  WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = r.order_id)
UNION ALL SELECT 'repeated_item_rows', (SELECT count(*) FROM order_items)
  - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items))
UNION ALL SELECT 'repeated_payment_rows', (SELECT count(*) FROM order_payments)
  - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments))
UNION ALL SELECT 'repeated_review_rows', (SELECT count(*) FROM order_reviews)
  - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews))
UNION ALL SELECT 'delivered_without_date', count(*) FROM shop_orders
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL
UNION ALL SELECT 'delivered_before_purchase', count(*) FROM shop_orders
  WHERE order_delivered_customer_date < order_purchase_timestamp
UNION ALL SELECT 'review_answer_before_creation', count(*) FROM order_reviews
  WHERE review_answer_timestamp < review_creation_date
"""

LOAD_RAW_TABLES_SQL = """
SELECT 'shop_orders' AS table_name, count(*) AS row_count FROM shop_orders
UNION ALL SELECT 'order_items', count(*) FROM order_items
UNION ALL SELECT 'order_payments', count(*) FROM order_payments
UNION ALL SELECT 'order_reviews', count(*) FROM order_reviews
UNION ALL SELECT 'shop_customers', count(*) FROM shop_customers
UNION ALL SELECT 'shop_sellers', count(*) FROM shop_sellers
UNION ALL SELECT 'shop_products', count(*) FROM shop_products
"""

DELIVERY_PERFORMANCE_SQL = f"""
WITH fact AS ({FACT_ORDERS_SQL}),
d AS (
  SELECT *, date_diff('day', CAST(order_estimated_delivery_date AS DATE),
                      CAST(order_delivered_customer_date AS DATE)) AS late_days
  FROM fact WHERE is_delivered = 1 AND customer_state IS NOT NULL),
a AS (
  SELECT customer_state,
         count(order_id) AS delivered_orders,
         count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS missing_delivery_date,
         count(*) FILTER (WHERE late_days <= 0) AS on_time_orders,
         count(*) FILTER (WHERE late_days > 0) AS late_orders,
         avg(CASE WHEN late_days > 0 THEN CAST(late_days AS DOUBLE) END) AS avg_days_late,
         avg(CASE WHEN late_days <= 0 THEN avg_review_score END) AS avg_review_on_time,
         avg(CASE WHEN late_days > 0 THEN avg_review_score END) AS avg_review_late
  FROM d GROUP BY customer_state)
SELECT *, round_even(CAST(on_time_orders AS DOUBLE) * 100.0
                     / nullif(on_time_orders + late_orders, 0) * 10, 0) / 10 AS on_time_pct
FROM a
"""

PAYMENT_MIX_SQL = f"""
WITH fact AS ({FACT_ORDERS_SQL}),
a AS (
  SELECT order_month, payment_type, count(order_id) AS orders,
         CAST(coalesce(sum(payment_value), 0) AS DECIMAL(38,2)) AS gmv,
         avg(CAST(installments AS DOUBLE)) AS avg_installments
  FROM fact WHERE is_delivered = 1 AND payment_type IS NOT NULL GROUP BY 1, 2)
SELECT *, round_even(CAST(gmv AS DOUBLE) * 100.0
                     / nullif(sum(CAST(gmv AS DOUBLE)) OVER (PARTITION BY order_month), 0) * 10, 0)
          / 10 AS gmv_share_pct
FROM a
"""


def _fit_ctes(rows: str, prefix: str) -> str:
    """CTEs fitting y = a[month] + b * t per key ``k`` over CTE ``rows`` (k, ds, y, t)."""
    p = prefix
    return f"""
{p}_mm AS (SELECT k, month(ds) AS m, avg(t) AS tm, avg(y) AS ym, count(*) AS c
           FROM {rows} GROUP BY k, month(ds)),
{p}_o AS (SELECT k, avg(t) AS tbar, avg(y) AS ybar, max(ds) AS last_ds, count(*) AS nn
          FROM {rows} GROUP BY k),
{p}_sums AS (
  SELECT r.k,
         sum((r.t - mm.tm) * (r.y - mm.ym)) AS sxy,
         sum((r.t - mm.tm) * (r.t - mm.tm)) AS sxx,
         sum((r.t - o.tbar) * (r.y - o.ybar)) AS sty,
         sum((r.t - o.tbar) * (r.t - o.tbar)) AS stt,
         max(mm.c) AS maxc
  FROM {rows} r
  JOIN {p}_mm mm ON mm.k = r.k AND mm.m = month(r.ds)
  JOIN {p}_o o ON o.k = r.k
  GROUP BY r.k),
{p}_b AS (SELECT k, CASE WHEN maxc > 1 THEN sxy / sxx ELSE sty / (1 + stt) END AS b FROM {p}_sums),
{p}_lv AS (SELECT mm.k, mm.m, mm.ym - b.b * mm.tm AS a FROM {p}_mm mm JOIN {p}_b b ON b.k = mm.k),
{p}_abar AS (SELECT k, avg(a) AS abar FROM {p}_lv GROUP BY k)"""


def _linear_forecast_sql(series: str, key: str | None) -> str:
    """Fitted history plus six future months per series ``(k, ds, y)``."""
    keep = f"k AS {key}, " if key else ""
    return f"""
WITH s AS ({series}),
r AS (SELECT k, ds, y, CAST(row_number() OVER (PARTITION BY k ORDER BY ds) - 1 AS DOUBLE) AS t FROM s),
{_fit_ctes('r', 'f')},
hist AS (
  SELECT r.k, r.ds, lv.a + b.b * r.t AS yhat, r.y AS actual, 0 AS is_forecast
  FROM r JOIN f_b b ON b.k = r.k JOIN f_lv lv ON lv.k = r.k AND lv.m = month(r.ds)),
steps AS (SELECT o.k, o.last_ds, o.nn, h FROM f_o o, range(1, 7) AS g(h)),
fut AS (
  SELECT st.k, CAST(st.last_ds + to_months(CAST(st.h AS INTEGER)) AS DATE) AS ds,
         coalesce(lv.a, ab.abar) + b.b * (st.nn - 1 + st.h) AS yhat,
         CAST(NULL AS DOUBLE) AS actual, 1 AS is_forecast
  FROM steps st
  JOIN f_b b ON b.k = st.k
  JOIN f_abar ab ON ab.k = st.k
  LEFT JOIN f_lv lv ON lv.k = st.k
       AND lv.m = month(CAST(st.last_ds + to_months(CAST(st.h AS INTEGER)) AS DATE))),
u AS (SELECT * FROM hist UNION ALL SELECT * FROM fut)
SELECT {keep}ds, yhat, yhat * 0.85 AS yhat_lower, yhat * 1.15 AS yhat_upper, actual,
       'LinearTrend' AS model, CAST(is_forecast AS INTEGER) AS is_forecast,
       CAST(NULL AS DOUBLE) AS mape
FROM u
"""


def _backtest_sql(series: str, key: str | None) -> str:
    keep = f"p.k AS {key}, " if key else ""
    return f"""
WITH s AS ({series}),
n AS (SELECT k, ds, y, CAST(row_number() OVER (PARTITION BY k ORDER BY ds) - 1 AS DOUBLE) AS t,
             count(*) OVER (PARTITION BY k) AS total FROM s),
q AS (SELECT * FROM n WHERE total >= 4),
tr AS (SELECT k, ds, y, t FROM q WHERE t < total - 3),
te AS (SELECT k, ds, y, t FROM q WHERE t >= total - 3),
{_fit_ctes('tr', 'g')},
p AS (
  SELECT te.k, te.ds, te.y AS actual, coalesce(lv.a, ab.abar) + b.b * te.t AS yhat
  FROM te JOIN g_b b ON b.k = te.k JOIN g_abar ab ON ab.k = te.k
  LEFT JOIN g_lv lv ON lv.k = te.k AND lv.m = month(te.ds)),
e AS (SELECT k, round_even(avg(CASE WHEN actual <> 0 THEN abs(actual - yhat) / abs(actual) END)
                           * 100 * 100, 0) / 100 AS mape FROM p GROUP BY k)
SELECT {keep}p.ds, p.actual, p.yhat, e.mape FROM p JOIN e ON e.k = p.k
"""


_SERIES_ALL = f"SELECT 1 AS k, ds, y FROM ({MONTHLY_SERIES_SQL})"
_SERIES_STATE = (
    "SELECT customer_state AS k, CAST(strptime(order_month, '%Y-%m') AS DATE) AS ds, "
    f"CAST(gmv AS DOUBLE) AS y FROM ({STATE_MONTHLY_REVENUE_SQL})"
)
_SERIES_SELLER = (
    "SELECT seller_id AS k, CAST(strptime(order_month, '%Y-%m') AS DATE) AS ds, "
    f"CAST(gmv AS DOUBLE) AS y FROM ({SELLER_MONTHLY_REVENUE_SQL})"
)
_SERIES_CATEGORY = (
    "SELECT product_category_name AS k, CAST(strptime(order_month, '%Y-%m') AS DATE) AS ds, "
    f"CAST(revenue AS DOUBLE) AS y FROM ({CATEGORY_MONTHLY_REVENUE_SQL})"
)

LINEAR_SEASONAL_FORECAST_SQL = _linear_forecast_sql(_SERIES_ALL, None)
FORECAST_BACKTEST_SQL = _backtest_sql(_SERIES_ALL, None)
STATE_FORECAST_BACKTEST_SQL = _backtest_sql(_SERIES_STATE, "customer_state")


def _keyed_forecast_sql(series: str, key: str) -> str:
    return f"""
SELECT {key}, ds, yhat, yhat_lower, yhat_upper, actual, model, is_forecast
FROM ({_linear_forecast_sql(series, key)})
"""


STATE_REVENUE_FORECAST_SQL = _keyed_forecast_sql(_SERIES_STATE, "customer_state")
SELLER_REVENUE_FORECAST_SQL = _keyed_forecast_sql(_SERIES_SELLER, "seller_id")
CATEGORY_REVENUE_FORECAST_SQL = _keyed_forecast_sql(_SERIES_CATEGORY, "product_category_name")

FORECAST_TABLE_SQL = f"""
SELECT f.ds, f.yhat, f.yhat_lower, f.yhat_upper, f.actual, f.model, f.is_forecast,
       (SELECT max(mape) FROM ({FORECAST_BACKTEST_SQL})) AS mape
FROM ({LINEAR_SEASONAL_FORECAST_SQL}) f
"""

REVENUE_FORECAST_RUN_SQL = f"""
SELECT ds, yhat, yhat_lower, yhat_upper, actual, model, mape, is_forecast
FROM ({LINEAR_SEASONAL_FORECAST_SQL})
"""

FORECAST_KPIS_SQL = f"""
WITH t AS ({FORECAST_TABLE_SQL})
SELECT coalesce((SELECT actual FROM t WHERE is_forecast = 0 AND actual IS NOT NULL
                 ORDER BY ds DESC LIMIT 1), 0.0) AS latest_actual,
       (SELECT sum(yhat) FROM t WHERE is_forecast = 1) AS forecast_total,
       (SELECT max(mape) FROM t) AS mape,
       (SELECT model FROM t ORDER BY ds LIMIT 1) AS model
"""

COHORT_MATRIX_SQL = f"""
WITH r AS ({COHORT_RETENTION_SQL}),
latest AS (SELECT DISTINCT cohort_month FROM r ORDER BY cohort_month DESC LIMIT 12)
SELECT strftime(cohort_month, '%Y-%m-%d') AS "Cohort",
       max(CASE WHEN period = 0 THEN retention_rate END) AS "M+0",
       max(CASE WHEN period = 1 THEN retention_rate END) AS "M+1",
       max(CASE WHEN period = 2 THEN retention_rate END) AS "M+2",
       max(CASE WHEN period = 3 THEN retention_rate END) AS "M+3",
       max(CASE WHEN period = 4 THEN retention_rate END) AS "M+4",
       max(CASE WHEN period = 5 THEN retention_rate END) AS "M+5",
       max(CASE WHEN period = 6 THEN retention_rate END) AS "M+6"
FROM r WHERE cohort_month IN (SELECT * FROM latest)
GROUP BY cohort_month
"""

YEARLY_GROWTH_SQL = f"""
WITH fact AS ({FACT_ORDERS_SQL}),
y AS (SELECT order_year, count(order_id) AS orders,
             CAST(coalesce(sum(payment_value), 0) AS DECIMAL(38,2)) AS gmv
      FROM fact WHERE is_delivered = 1 GROUP BY order_year),
g AS (SELECT *,
             CASE WHEN lag(gmv) OVER (ORDER BY order_year) <> 0
                  THEN (CAST(gmv AS DOUBLE) - CAST(lag(gmv) OVER (ORDER BY order_year) AS DOUBLE))
                       / CAST(lag(gmv) OVER (ORDER BY order_year) AS DOUBLE) * 100 END AS gmv_growth_pct,
             CASE WHEN lag(orders) OVER (ORDER BY order_year) <> 0
                  THEN (CAST(orders AS DOUBLE) - lag(orders) OVER (ORDER BY order_year))
                       / lag(orders) OVER (ORDER BY order_year) * 100 END AS order_growth_pct
      FROM y),
s AS (SELECT arg_min(CAST(gmv AS DOUBLE), order_year) AS g0, arg_max(CAST(gmv AS DOUBLE), order_year) AS g1,
             max(order_year) - min(order_year) AS years FROM y)
SELECT g.*, CASE WHEN s.years > 0 AND s.g0 > 0
                 THEN (pow(s.g1 / s.g0, 1.0 / s.years) - 1) * 100 END AS cagr_pct
FROM g, s
"""

# Nearest cent of the double estimate by its exact binary value: 100 * est is
# formed exactly as a + b from a half-width split of est, then the fraction is
# compared with one half without rounding; exact ties go to the even cent.
FREIGHT_ESTIMATE_ROUNDED_SQL = f"""
WITH x AS ({FREIGHT_ESTIMATE_SQL}),
s AS (SELECT *, 134217729.0 * est AS c FROM x),
h AS (SELECT *, c - (c - est) AS hi FROM s),
p AS (SELECT *, 100.0 * hi AS a, 100.0 * (est - hi) AS b FROM h),
q AS (SELECT *, floor(a) AS k, (a - floor(a) - 0.5) + b AS r FROM p)
SELECT order_id, order_item_id, seller_id, price,
       CAST((k + CASE WHEN r > 0 THEN 1 WHEN r < 0 THEN 0
                      WHEN CAST(k AS BIGINT) % 2 = 0 THEN 0 ELSE 1 END) / 100 AS DECIMAL(18,2))
         AS freight_estimate
FROM q
"""
