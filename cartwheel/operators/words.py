"""Words in reviews, and city names in their many spellings."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Letters, each with the combining marks that follow it.
WORD = r"(?:\p{L}\p{M}*)+"


def words_of(text: Column) -> Column:
    """Distinct lower-case words of a text; none for null."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))
    return F.array_distinct(F.transform(found, F.lower))


def review_word_scores(reviews: DataFrame) -> DataFrame:
    """Mean score of the reviews that contain each word, in title or message.

    A review counts once, however often it was sent and a word occurs in it. Texts
    are reduced to their words before the copies meet.
    """
    held = F.array_union(words_of(F.col("review_comment_title")), words_of(F.col("review_comment_message")))
    once = reviews.select("review_id", "order_id", "review_score", held.alias("words")).dropDuplicates(["review_id", "order_id"])
    return once.select(F.explode("words").alias("word"), "review_score").groupBy("word").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg(F.col("review_score").cast("double")).alias("avg_score")
    )


@F.arrow_udf(StringType())
def _tidy(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Composed, in lower case, with single inner spaces."""
    for batch in batches:
        yield pa.array([None if t is None else " ".join(unicodedata.normalize("NFC", unicodedata.normalize("NFC", t).lower()).split()) for t in batch.to_pylist()], pa.string())


@F.arrow_udf(StringType())
def _plain(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Without accents: canonical decomposition less its combining marks."""
    for batch in batches:
        yield pa.array([None if t is None else "".join(c for c in unicodedata.normalize("NFD", t) if not unicodedata.category(c).startswith("M")) for t in batch.to_pylist()], pa.string())


def city_names(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """One name for all spellings of a city, per state and text as stored.

    Spellings name one city if they differ at most in case, white space and
    accents. The commonest tidy spelling gives the name; of equally common ones,
    the last in byte order. Rows are counted per spelling first, so Python sees
    each spelling once.
    """
    side = lambda rows, kind, c, s: rows.groupBy(F.col(f"{kind}_state").alias("state"), F.col(f"{kind}_city").alias("city")).agg(F.count(F.lit(1)).alias("n")).select("state", "city", F.lit(c).cast("long").alias("c"), F.lit(s).cast("long").alias("s"), "n")
    both = side(customers, "customer", 1, 0).unionByName(side(sellers, "seller", 0, 1))
    texts = both.groupBy("state", "city").agg(F.sum(F.col("c") * F.col("n")).alias("customers"), F.sum(F.col("s") * F.col("n")).alias("sellers"))
    tidy = texts.withColumn("tidy", _tidy("city")).withColumn("plain", _plain("tidy"))
    same = Window.partitionBy("state", "plain")  # the spellings of one city
    counted = tidy.withColumn("rows", F.sum(F.col("customers") + F.col("sellers")).over(Window.partitionBy("state", "plain", "tidy")))
    named = counted.withColumn("city_name", F.max(F.struct("rows", "tidy")).over(same)["tidy"])
    return named.select("state", "city", "city_name", "customers", "sellers")


def with_city_names(rows: DataFrame, kind: str, names: DataFrame) -> DataFrame:
    """``rows`` of customers or sellers (``kind``) with the city's name in place of its text."""
    city, state = f"{kind}_city", f"{kind}_state"
    named = names.select(F.col("state").alias("_state"), F.col("city").alias("_city"), F.col("city_name").alias("_name"))
    joined = rows.join(named, F.col(state).eqNullSafe(F.col("_state")) & F.col(city).eqNullSafe(F.col("_city")), "left")
    return joined.select(*[F.col("_name").alias(c) if c == city else F.col(c) for c in rows.columns])


REVIEW_WORD_SCORES_SQL = r"""
WITH r AS (SELECT DISTINCT ON (review_id, order_id) * FROM order_reviews),
     w AS (SELECT DISTINCT review_id, order_id, review_score, lower(word) AS word FROM (
             SELECT *, unnest(regexp_extract_all(coalesce(review_comment_title, '') || ' ' || coalesce(review_comment_message, ''), '(?:\p{L}\p{M}*)+')) AS word FROM r))
SELECT word, count(*) AS reviews, avg(review_score) AS avg_score FROM w GROUP BY word
"""
