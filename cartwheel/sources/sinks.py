"""Writers for published tables and result files.

Every writer replaces its target (overwrite mode) and counts the rows it
wrote with an ``Observation``, so no second pass over the data is needed to
report sizes.  A target path is only ever overwritten by the job that owns
it; nothing else is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> int:
    """Replace the Parquet table at ``path`` with ``df``; return its row count."""
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def write_csv(df: DataFrame, path: str) -> int:
    """Replace the header CSV result at ``path``; text with commas, quotes or
    line breaks is quoted, quotes doubled, fractions of a second are kept.
    Returns the data-row count."""
    obs = Observation()
    # As text, timestamps have a fraction only where there is one.
    text = {f.name: F.col(f"`{f.name}`").cast("string") for f in df.schema if isinstance(f.dataType, TimestampNTZType)}
    (
        df.withColumns(text).observe(obs, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("escapeQuotes", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )
    return int(obs.get["rows"])


def read_csv_result(spark, path: str, schema) -> DataFrame:
    """Read back a result written by ``write_csv`` with its schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
    )
