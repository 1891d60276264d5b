"""Churn features, labels, a stratified split and boosted-tree scoring.

The label is a threshold on ``recency_days``, which is also a feature, so a
test AUC near 1 is expected: the model mostly learns the threshold.  Callers
may pass their own feature list and label.

* The split orders persons within each class by a seeded hash of their id
  (a distributed sort of these keys, see ``ranking.keys_at``) and takes the
  first ``round(share * class size)`` of each class, so the class shares are
  exact and the choice does not depend on partitioning.
* Training is MLlib's ``GBTClassifier`` behind stages that bin the features and
  assemble the vector, so a saved model scores raw feature rows.  Trees only ask
  which bin a value is in, so rows equal in all bins are one weighted row: all
  rows count, and the cost of 300 trees hardly grows with them.
* AUC is MLlib's exact (unbinned) ROC area; the classification report is a
  single aggregate of the confusion counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.expressions import flag, right_closed_bins, round_half_even
from cartwheel.operators.fact import delivered
from cartwheel.operators.ranking import keys_at, sort_key
from cartwheel.session import cut_lineage

PERSON = "customer_unique_id"
FEATURES = ("recency_days", "frequency", "monetary", "avg_order_value", "freight_ratio", "clv_proxy")
RISK_EDGES = (0.0, 0.4, 0.7, 1.0)
RISK_LABELS = ("Low", "Medium", "High")
#: Bins of each feature, as many as MLlib's trees make by themselves.
BINS = 32
#: Row sampling draws single rows of up to this many, and of more, groups of equal
#: rows that are no larger than this share of the table.
SAMPLING_UNITS = 200_000
#: Least partitions of the training rows, and rows in each beyond that. MLlib samples
#: rows per partition, so their number depends on the rows alone: the model is then
#: the same on every cluster.
TRAINING_PARTITIONS, PARTITION_ROWS = 4, 50_000
#: Up to this many different scores are sent to every executor; more are joined by a shuffle.
BROADCAST_SCORES = 1_000_000


@dataclass(frozen=True)
class BoostSettings:
    """Boosted-tree settings; the defaults are the full model."""

    max_iter: int = 300
    max_depth: int = 5
    step_size: float = 0.05
    subsampling_rate: float = 0.8
    feature_subset: str = "0.8"
    seed: int = 42


FULL_MODEL = BoostSettings()
BASIC_MODEL = BoostSettings(max_iter=100, max_depth=4, step_size=0.1, subsampling_rate=1.0, feature_subset="all")


def order_means() -> dict[str, Column]:
    """What the features need of a person's delivered orders besides the RFM metrics."""
    return {
        "_aov": F.avg(F.col("payment_value").cast("double")),
        "_fr": F.avg("freight_ratio"),
        "avg_review": F.avg("avg_review_score"),
        "n_orders": F.count("order_id"),
    }


def churn_features(segments: DataFrame, fact: DataFrame | None = None, default_ratio: float = 0.1) -> DataFrame:
    """RFM segment rows plus mean order value, freight ratio, review and order count.

    Without ``fact``, the segments must hold the columns of ``order_means``.
    """
    means = order_means()
    kept = [c for c in segments.columns if c not in means]
    if fact is not None:
        per_person = delivered(fact).groupBy(PERSON).agg(*[m.alias(name) for name, m in means.items()])
        segments = segments.select(*kept).join(per_person, PERSON, "left")
    return segments.select(
        *kept,
        F.coalesce("_aov", F.col("monetary").cast("double")).alias("avg_order_value"),
        F.coalesce("_fr", F.lit(default_ratio)).alias("freight_ratio"),
        "avg_review",
        "n_orders",
    )


def churn_label(metrics: DataFrame, threshold_days: int = 180) -> DataFrame:
    """``churned`` = 1 when ``recency_days`` exceeds the threshold (strictly)."""
    return metrics.select(
        PERSON, "recency_days", flag(F.col("recency_days") > F.lit(threshold_days)).alias("churned")
    )


class SingleClassError(ValueError):
    """The labels hold only one class, so no classifier can be trained."""


def stratified_split(
    labelled: DataFrame, label: str = "churned", test_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add ``is_test``: per class, the first round(share * size) persons by a seeded hash."""
    sizes = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("_size"))
    classes = sizes.collect()  # one row per class: bounded by the label's values
    if len(classes) < 2:
        raise SingleClassError(f"need two classes in {label!r}, found {len(classes)}")
    order = [F.col(label), F.xxhash64(F.lit(seed), F.col(PERSON)), F.col(PERSON)]
    last, running = {}, 0  # the place of each class's last test person
    for r in sorted(classes, key=lambda r: r[label]):
        quota = int(round(test_share * r["_size"]))
        if quota:
            last[r[label]] = running + quota
        running += r["_size"]
    # The hash's upper 16 bits: few values, each with few persons.
    keys = keys_at(labelled, order, list(last.values()), [F.col(label), F.shiftright(order[1], 48)])
    is_test = F.lit(False)
    for value, place in last.items():
        is_test = is_test | ((F.col(label) == F.lit(value)) & (sort_key(order) <= keys[place]))
    return labelled.withColumn("is_test", flag(is_test))


def _vector_input(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.withColumns({f"_x_{c}": F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in features})


def bin_edges(counts: Sequence[tuple[float, int]], bins: int = BINS) -> list[float]:
    """Inner edges of at most ``bins`` bins of about equal size; a frequent value has its own.

    ``counts`` are values, each once, with their numbers of rows. A bin holds its lower edge.
    """
    starts, held, left, free = [], 0, sum(n for _, n in counts), bins
    for value, n in sorted(counts):
        if not held:
            starts.append(value)
        held += n
        if len(counts) <= bins or (free > 1 and held * free >= left):
            left, free, held = left - held, free - 1, 0
    return starts[1:] or starts


def _bucketizer(rows: DataFrame, columns: Sequence[str]) -> Bucketizer:
    """Bins of each column, from all its values at three significant digits."""
    values = rows.select(F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col(c).alias("x")) for i, c in enumerate(columns)])).alias("v")).select("v.*")
    step = F.pow(F.lit(10.0), F.floor(F.log10(F.abs("x"))) - 2)
    rounded = F.when(F.col("x") == 0, F.lit(0.0)).otherwise(F.rint(F.col("x") / step) * step)
    counts = [[] for _ in columns]
    # At most 1,800 values for each power of ten, whatever the number of rows.
    for r in values.groupBy("i", rounded.alias("x")).count().collect():
        counts[r["i"]].append((r["x"], r["count"]))
    splits = [[-math.inf, *bin_edges(c), math.inf] for c in counts]
    return Bucketizer(splitsArray=splits, inputCols=list(columns), outputCols=[f"_bin{c}" for c in columns])


def weighted_rows(rows: DataFrame, columns: Sequence[str], n: int, units: int = SAMPLING_UNITS) -> DataFrame:
    """Rows equal in ``columns`` as one with their number as ``_weight``, in parts of at most n / ``units`` rows."""
    parts = F.ceil(F.col("_n") / F.lit(max(1.0, n / units))).cast("int")
    grouped = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    return grouped.select(*columns, (F.col("_n") / parts).alias("_weight"), F.explode(F.sequence(F.lit(1), parts)).alias("_part"))


def train_churn_model(
    train: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = "churned",
    settings: BoostSettings = FULL_MODEL,
    training_rows: int | None = None,
) -> PipelineModel:
    """Fit bins, assembler and boosted trees on all rows, or about ``training_rows`` of them (nulls as 0)."""
    inputs = [f"_x_{c}" for c in features]
    rows = _vector_input(train, features).withColumn("_label", F.col(label).cast("double"))
    if training_rows is not None:
        share = training_rows / max(1, rows.count())
        # Drawn by the whole row, id included, so that persons with equal features are drawn independently.
        rows = rows.where(F.pmod(F.xxhash64(*train.columns), F.lit(1_000_000)) < F.lit(share * 1_000_000))
    rows = cut_lineage(rows.select("_label", *inputs))
    sizes = [r["count"] for r in rows.groupBy("_label").count().collect()]  # at most two values
    if len(sizes) < 2:
        raise SingleClassError(f"training rows hold one class of {label!r}")
    bucketizer = _bucketizer(rows, inputs)
    bins = bucketizer.getOutputCols()
    assembler = VectorAssembler(inputCols=bins, outputCol="features")
    gbt = GBTClassifier(
        featuresCol="features",
        labelCol="_label",
        weightCol="_weight",
        maxIter=settings.max_iter,
        maxDepth=settings.max_depth,
        maxBins=BINS,
        stepSize=settings.step_size,
        subsamplingRate=settings.subsampling_rate,
        featureSubsetStrategy=settings.feature_subset,
        lossType="logistic",
        seed=settings.seed,
    )
    weighted = weighted_rows(bucketizer.transform(rows), ["_label", *bins], sum(sizes)).persist()
    partitions = max(TRAINING_PARTITIONS, weighted.count() // PARTITION_ROWS)
    # The same rows in the same places, whatever the partitions of the input.
    placed = weighted.repartition(partitions, *weighted.columns).sortWithinPartitions(*weighted.columns)
    # Each tree takes several jobs, whose tasks all carry the lineage of these rows: stored rows have a short one.
    stored = cut_lineage(assembler.transform(placed).select("features", "_label", "_weight"))
    weighted.unpersist()
    model = gbt.fit(stored)
    return PipelineModel([bucketizer, assembler, model])


def score(model: PipelineModel, df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Append ``churn_probability``, the model's probability of class 1.

    Rows equal in all bins have the same score, so the trees see each combination of
    bins once: their work hardly grows with the table.
    """
    bucketizer, *trees = model.stages
    bins = bucketizer.getOutputCols()
    binned = bucketizer.transform(_vector_input(df, features)).select(*df.columns, *bins)
    scored = PipelineModel(trees).transform(binned.select(*bins).distinct())
    scores = cut_lineage(scored.select(*bins, vector_to_array(F.col("probability"))[1].alias("churn_probability")))
    if scores.count() <= BROADCAST_SCORES:
        scores = F.broadcast(scores)
    return binned.join(scores, bins).select(*df.columns, "churn_probability")


def feature_importance(spark, model: PipelineModel, features: Sequence[str] = FEATURES) -> DataFrame:
    """One row per feature with its importance (they sum to 1), largest first."""
    values = model.stages[-1].featureImportances.toArray().tolist()
    rows = [(name, float(v)) for name, v in zip(features, values)]  # one row per feature
    df = spark.createDataFrame(rows, "feature string, importance double")
    return df.orderBy(F.col("importance").desc(), F.col("feature"))


def churn_risk_band(scored: DataFrame, prob: str = "churn_probability") -> DataFrame:
    """Low (0, 0.4], Medium (0.4, 0.7], High (0.7, 1]; 0, nulls and outliers get null."""
    return scored.withColumn("churn_risk", right_closed_bins(prob, RISK_EDGES, RISK_LABELS))


def roc_auc(scored_test: DataFrame, label: str = "churned", prob: str = "churn_probability") -> float:
    """Exact ROC area over all rows (ties count one half), computed by MLlib."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=prob, labelCol="_label", metricName="areaUnderROC", numBins=0
    )
    return evaluator.evaluate(scored_test.withColumn("_label", F.col(label).cast("double")))


def classification_report(
    scored_test: DataFrame, label: str = "churned", prob: str = "churn_probability", threshold: float = 0.5
) -> DataFrame:
    """Precision, recall, F1 and support per class plus accuracy and averages."""
    pred = F.col(prob) > F.lit(threshold)
    y = F.col(label) == 1
    counts = scored_test.agg(
        F.count_if(y & pred).alias("tp"),
        F.count_if(~y & pred).alias("fp"),
        F.count_if(y & ~pred).alias("fn"),
        F.count_if(~y & ~pred).alias("tn"),
    )

    def safe(num, den):
        return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))

    def f1(p, r):
        return F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))

    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p1, r1 = safe(tp, tp + fp), safe(tp, tp + fn)
    p0, r0 = safe(tn, tn + fn), safe(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    f1_1, f1_0 = f1(p1, r1), f1(p0, r0)
    acc = safe(tp + tn, n)

    def row(name, p, r, f, s):
        return F.struct(
            F.lit(name).alias("label"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            s.cast("long").alias("support"),
        )

    null = F.lit(None).cast("double")
    rows = F.array(
        row("Retained", p0, r0, f1_0, s0),
        row("Churned", p1, r1, f1_1, s1),
        row("accuracy", null, null, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row(
            "weighted avg",
            safe(p0 * s0 + p1 * s1, n),
            safe(r0 * s0 + r1 * s1, n),
            safe(f1_0 * s0 + f1_1 * s1, n),
            n,
        ),
    )
    return counts.select(F.inline(rows))


def segment_summary(scored: DataFrame) -> DataFrame:
    """Per segment: persons, mean monetary and mean churn probability (2 places)."""
    return scored.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        round_half_even(F.avg(F.col("monetary").cast("double")), 2).alias("avg_monetary"),
        round_half_even(F.avg("churn_probability"), 2).alias("avg_churn_prob"),
    )
