"""Jobs about customers over time, compared with DuckDB, and their laws."""

from __future__ import annotations

import datetime as dt
import unicodedata
from decimal import Decimal

import pytest

from cartwheel.operators import affinity, history, holidays, settlement, words
from cartwheel.plans import customers, marts
from cartwheel.session import output_path
from cartwheel.sources.readers import Tables
from marketplace_data import assert_same_rows, compare_with_sql, data_dir

CASES = [
    (customers.segment_history, history.SEGMENT_HISTORY_SQL),
    (customers.customer_address_history, history.ADDRESS_HISTORY_SQL),
    (customers.return_curve, history.RETURN_CURVE_SQL),
    (customers.category_affinity, affinity.CATEGORY_AFFINITY_SQL),
    (customers.review_word_scores, words.REVIEW_WORD_SCORES_SQL),
    (customers.payment_reconciliation, settlement.PAYMENT_RECONCILIATION_SQL),
    (customers.installment_receivables, settlement.INSTALLMENT_RECEIVABLES_SQL),
    (customers.seller_settlement, settlement.SELLER_SETTLEMENT_SQL),
    (customers.holiday_sales_effect, holidays.HOLIDAY_SALES_EFFECT_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, duck, dataset, job, statement):
    compare_with_sql(job(spark, data_dir(dataset)), duck(dataset), statement)


def test_the_last_snapshot_equals_the_segments_of_that_day(spark):
    src = data_dir("sf0.01")
    customers.segment_history(spark, src)
    stored = spark.read.parquet(output_path(spark, "marts", "segment_history"))
    day = stored.selectExpr("max(snapshot_date)").first()[0]
    now = marts.rfm_segments(spark, src, f"{day} 00:00:00").select("customer_unique_id", "recency_days", "frequency", "r_score", "f_score", "segment")
    assert_same_rows([tuple(r) for r in stored.where(f"snapshot_date = '{day}'").select(now.columns).collect()], [tuple(r) for r in now.collect()])


def test_a_return_to_an_old_address_opens_a_new_version(spark):
    day = lambda k: dt.datetime(2024, 1, k)
    orders = spark.createDataFrame([("a", "1", day(1)), ("b", "2", day(2)), ("c", "1", day(3)), ("d", "3", day(3)), ("e", "x", day(4))], "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz")
    people = spark.createDataFrame([("1", "p", "01", "Rio", "RJ"), ("2", "p", "02", "Sao", "SP"), ("3", "p", "01", "rio", "RJ")], "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string")
    rows = history.address_history(orders, people).orderBy("version").collect()
    assert [(r.version, r.customer_city, r.valid_from, r.valid_to, r.orders) for r in rows] == [(1, "Rio", day(1), day(2), 1), (2, "Sao", day(2), day(3), 1), (3, "Rio", day(3), None, 2)]


def test_money_laws(spark):
    t = Tables(spark, data_dir("odd"))
    again = settlement.payment_reconciliation(t.orders, t.items.union(t.items), t.payments.union(t.payments))
    plain = settlement.payment_reconciliation(t.orders, t.items, t.payments)
    assert sorted(again.collect()) == sorted(plain.collect())
    exceptions = customers.payment_reconciliation(spark, data_dir("odd")).where("difference <> 0").count()
    assert spark.read.parquet(output_path(spark, "marts", "payment_exceptions")).count() == exceptions > 0
    due = customers.installment_receivables(spark, data_dir("sf0.01")).orderBy("due_month").collect()
    assert due[-1].balance == 0 and all(r.balance >= 0 for r in due)
    splits = settlement.order_splits(t.orders, t.items, t.payments)
    paid = t.payments.distinct().join(splits.select("order_id").distinct(), "order_id").selectExpr("sum(payment_value)").first()[0]
    assert splits.selectExpr("sum(amount_paid)").first()[0] == paid


def test_an_order_is_split_to_the_cent(spark):
    orders = spark.createDataFrame([("o", "delivered", dt.datetime(2024, 1, 31))], "order_id string, order_status string, order_purchase_timestamp timestamp_ntz")
    money = "decimal(18,2)"
    items = spark.createDataFrame([("o", k, s, Decimal("10.00"), Decimal("0.00")) for k, s in enumerate("bac", 1)], f"order_id string, order_item_id int, seller_id string, price {money}, freight_value {money}")
    payments = spark.createDataFrame([("o", 1, 3, Decimal("100.00"))], f"order_id string, payment_sequential int, payment_installments int, payment_value {money}")
    assert {r.seller_id: str(r.amount_paid) for r in settlement.order_splits(orders, items, payments).collect()} == {"b": "33.34", "a": "33.33", "c": "33.33"}
    due = settlement.installment_receivables(orders, payments).orderBy("due_month").collect()
    assert [(r.due_month, str(r.amount), str(r.balance)) for r in due] == [("2024-01", "33.34", "66.66"), ("2024-02", "33.33", "33.33"), ("2024-03", "33.33", "0.00")]


def test_words_keep_their_accents(spark):
    rows = [("r", "o", 5, "Lã la", "LÃ! ãb\r\nx1y"), ("r", "o", 5, "Lã la", "LÃ! ãb\r\nx1y"), ("s", "o", 1, None, "la\U0001f600")]
    found = words.review_word_scores(spark.createDataFrame(rows, "review_id string, order_id string, review_score int, review_comment_title string, review_comment_message string"))
    assert {r.word: (r.reviews, r.avg_score) for r in found.collect()} == {"lã": (1, 5), "la": (2, 3), "ãb": (1, 5), "x": (1, 5), "y": (1, 5)}


def test_city_spellings_get_one_name(spark):
    src = data_dir("odd")
    t = Tables(spark, src)
    names = {(r.state, r.city): r for r in customers.city_cleanup(spark, src).collect()}
    tidy = lambda text: " ".join(unicodedata.normalize("NFC", text).lower().split())
    plain = lambda text: "".join(c for c in unicodedata.normalize("NFD", tidy(text)) if not unicodedata.combining(c))
    seen = [(r.customer_state, r.customer_city, 0) for r in t.customers.collect()] + [(r.seller_state, r.seller_city, 1) for r in t.sellers.collect()]
    counts = {}
    for state, city, _ in seen:
        own = counts.setdefault((state, plain(city)), {})
        own[tidy(city)] = own.get(tidy(city), 0) + 1
    for state, city, _ in seen:
        own = counts[state, plain(city)]
        assert names[state, city].city_name == max(own, key=lambda c: (own[c], c.encode()))
    assert len(names) == len({s[:2] for s in seen}) and sum(r.customers for r in names.values()) == t.customers.count()
    clean = spark.read.parquet(output_path(spark, "marts", "clean_customers"))
    assert clean.columns == t.customers.columns and clean.count() == t.customers.count()
    again = words.city_names(clean, spark.read.parquet(output_path(spark, "marts", "clean_sellers")))
    assert again.where("city <> city_name").isEmpty()
