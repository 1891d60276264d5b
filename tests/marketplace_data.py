"""Test-data folders and comparisons of Spark results with DuckDB."""

from __future__ import annotations

import math
import os

TABLES = (
    "shop_orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "shop_customers",
    "shop_sellers",
    "shop_products",
    "holiday_calendar",
)


def data_dir(name: str) -> str:
    """Folder of one test-data set (``sf0.001``, ``sf0.01``, ``odd`` ...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def rows_of_spark(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def assert_same_rows(left, right, rel_tol: float = 1e-9):
    """Multiset equality with a relative tolerance on doubles."""
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"

    def key(row):
        return tuple((x is None, str(x) if not isinstance(x, float) else "") for x in row)

    ls = sorted(left, key=key)
    rs = sorted(right, key=key)
    for a, b in zip(ls, rs):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (a, b)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel_tol, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)


def compare_with_sql(spark_df, con, sql, columns=None, rel_tol=1e-9):
    columns = columns or spark_df.columns
    assert_same_rows(rows_of_spark(spark_df, columns), rows_of_duck(con, sql, columns), rel_tol)
