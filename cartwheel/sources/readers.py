"""Readers for the raw marketplace inputs (Parquet or header CSV).

Every reader applies the declared schema of ``schemas.SCHEMAS``: known columns
are cast to their declared type, unknown columns pass through unchanged and a
missing required column stops the job with an error naming table and column.
Nothing is dropped, trimmed or re-cased.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.session import path_exists
from cartwheel.sources.schemas import RAW_TABLES, REQUIRED, SCHEMAS


#: Names that exports use for the tables, as in ``market_orders_dataset.csv``.
EXPORT_NAMES = {
    "shop_orders": "orders",
    "order_items": "order_items",
    "order_payments": "order_payments",
    "order_reviews": "order_reviews",
    "shop_customers": "customers",
    "shop_products": "products",
    "shop_sellers": "sellers",
}
#: Stands for a quoted empty field while CSV is read; an unquoted one is null.
_EMPTY = "\x01"


class MissingTableError(FileNotFoundError):
    """The file of a required table is absent."""


class MissingColumnError(ValueError):
    """A required input column is absent."""


def table_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return posixpath.join(source_dir.rstrip("/"), f"{name}.{fmt}")


def check_required(df: DataFrame, name: str) -> DataFrame:
    present = set(df.columns)
    for col in REQUIRED.get(name, ()):
        if col not in present:
            raise MissingColumnError(f"table {name!r} lacks required column {col!r}")
    return df


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast declared columns to their declared types, keeping column order."""
    check_required(df, name)
    declared = {f.name: f.dataType for f in SCHEMAS.get(name, T.StructType([])).fields}
    cols = []
    for field in df.schema.fields:
        want = declared.get(field.name)
        if want is None or field.dataType == want:
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).cast(want).alias(field.name))
    return df.select(*cols)


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Header CSV with RFC 4180 quoting; unquoted empty fields are null, quoted ones empty text.

    Quoted fields may hold line breaks, so each file is one task. Tables listed in
    the setting ``spark.cartwheel.csv.singleLine`` (names with commas between) have
    none, and their files are split.
    """
    split = spark.conf.get("spark.cartwheel.csv.singleLine", "").replace(" ", "").split(",")
    options = {"header": True, "multiLine": name not in split, "escape": '"', "mode": "FAILFAST", "nullValue": "", "emptyValue": _EMPTY}
    options |= {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    header = spark.read.options(**options).csv(path).columns
    text = spark.read.schema(T.StructType([T.StructField(c, T.StringType()) for c in header])).options(**options).csv(path)
    declared = {f.name: f.dataType for f in SCHEMAS.get(name, T.StructType([])).fields}
    columns = []
    for c in header:
        value = F.col(f"`{c}`")
        if isinstance(declared.get(c, T.StringType()), T.StringType):
            columns.append(F.when(value == _EMPTY, "").otherwise(value).alias(c))
        else:
            columns.append(F.when(value != _EMPTY, value).cast(declared[c]).alias(c))
    return check_required(text.select(*columns), name)


def named_file(spark: SparkSession, source_dir: str, name: str, prefix: str | None = None) -> str | None:
    """Path of a table whose file isn't called after it.

    The setting ``spark.cartwheel.file.<table>`` gives a file's name within the
    source folder. A ``prefix``, or the setting ``spark.cartwheel.filePrefix``, stands
    for exports called ``<prefix>_<name>_dataset.csv``, see :data:`EXPORT_NAMES`.
    """
    file = spark.conf.get(f"spark.cartwheel.file.{name}", None)
    prefix = prefix or spark.conf.get("spark.cartwheel.filePrefix", None)
    if not file and prefix and name in EXPORT_NAMES:
        file = f"{prefix}_{EXPORT_NAMES[name]}_dataset.csv"
    return posixpath.join(source_dir.rstrip("/"), file) if file else None


def detect_format(spark: SparkSession, source_dir: str, name: str) -> str:
    """``parquet`` if ``<name>.parquet`` exists in the folder, else ``csv``."""
    return "parquet" if path_exists(spark, table_path(source_dir, name, "parquet")) else "csv"


def read_table(spark: SparkSession, source_dir: str, name: str, fmt: str | None = None, prefix: str | None = None) -> DataFrame:
    """Read one input table ``<source_dir>/<name>.<fmt>`` with its declared schema.

    ``fmt=None`` picks Parquet when present and header CSV otherwise.
    """
    path = named_file(spark, source_dir, name, prefix)
    if path:
        fmt = "csv" if path.endswith((".csv", ".csv.gz")) else "parquet"
    else:
        fmt = fmt or detect_format(spark, source_dir, name)
        path = table_path(source_dir, name, fmt)
    if not path_exists(spark, path):
        raise MissingTableError(f"table {name!r} has no file {path}")
    if fmt == "csv":
        return read_csv_table(spark, path, name)
    return conform(spark.read.parquet(path), name)


def read_raw(spark: SparkSession, source_dir: str, fmt: str | None = None) -> dict[str, DataFrame]:
    """The seven raw inputs keyed by table name."""
    return {name: read_table(spark, source_dir, name, fmt) for name in RAW_TABLES}


class Tables:
    """Lazy, cached access to the inputs of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str, fmt: str | None = None, prefix: str | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.fmt = fmt
        self.prefix = prefix
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.source_dir, name, self.fmt, self.prefix)
        return self._frames[name]

    @property
    def orders(self) -> DataFrame:
        return self["shop_orders"]

    @property
    def items(self) -> DataFrame:
        return self["order_items"]

    @property
    def payments(self) -> DataFrame:
        return self["order_payments"]

    @property
    def reviews(self) -> DataFrame:
        return self["order_reviews"]

    @property
    def customers(self) -> DataFrame:
        return self["shop_customers"]

    @property
    def sellers(self) -> DataFrame:
        return self["shop_sellers"]

    @property
    def products(self) -> DataFrame:
        return self["shop_products"]

    @property
    def holidays(self) -> DataFrame:
        return self["holiday_calendar"]
