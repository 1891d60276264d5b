"""Find licence notices in texts by diagonal voting.

Every run of :data:`GRAM` words of every text is joined, by hash, to the places
where it stands in the templates. A hit votes for its *diagonal*, the text
position minus the template position: an unbroken copy of a template puts all
its votes on one diagonal, and inserted or missing words move the rest of it to
a neighbouring one. Diagonals of one template that lie close together are merged
and verified by the share of the template's runs that they cover.

Short phrases count only where they stand word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.text import byte_set, shingles, slices, words

#: Words in a hashed run; templates are at least this long.
GRAM = 3
#: Merged diagonals lie at most this many words apart.
NEIGHBOURS = 4
#: Share of a notice's runs that a copy must show.
COVERAGE = 0.6

#: Licence phrases that count wherever they stand word for word, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Opening sentences of common licence notices, with their labels.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "this work is licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
}

#: Bytes of words: everything but ASCII characters other than letters and digits.
_WORD = ~byte_set("00-2F 3A-40 5B-60 7B-7F")


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, and of each whole run its text and hash (runs in order of place)."""
    found = words(data, offsets, _WORD)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(found.first))
    runs = shingles(found.hashes(fold_case=True), GRAM)
    whole = np.flatnonzero(owner[: len(runs)] == owner[GRAM - 1 :]) if len(runs) else np.zeros(0, dtype=np.int64)
    return found.first, whole, runs[whole].view(np.int64)


def _templates(phrases: dict[str, str], notices: dict[str, str]) -> list[tuple[int, int, int, str, bool, int]]:
    rows = []
    for template, (text, label) in enumerate([*phrases.items(), *notices.items()]):
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        _, places, hashes = _grams(data, np.array([0, len(data)]))
        if not len(hashes):
            raise ValueError(f"a template needs at least {GRAM} words: {text!r}")
        rows += [(h, template, at, label, template < len(phrases), len(hashes)) for at, h in zip(places.tolist(), hashes.tolist(), strict=True)]
    return rows


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Licence labels of every document.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of phrases),
    ``first_word`` and ``last_word`` (their smallest and largest start, counted
    in words from 0; null without any), ``base_labels`` and ``labels`` (of
    phrases, and of phrases and notices: distinct, sorted, comma-joined) and
    ``score``, the largest share of a template that was found. Null and empty
    texts have no words; repeated rows give repeated results.
    """
    spark = docs.sparkSession

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_id = TaskContext.get().partitionId() << 40
        for batch in batches:
            for row, data, offsets in slices(batch.column("text")):
                first, places, hashes = _grams(data, offsets)
                n = len(offsets) - 1
                owner = np.searchsorted(first, places, side="right") - 1
                rows = np.r_[np.arange(n), owner]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(rows + row_id),
                        batch.column("doc_id").slice(row, n).take(pa.array(rows)),
                        pa.array(np.diff(first)[rows]),
                        pa.array(np.r_[np.full(n, -1), places - first[owner]]),
                        pa.array(np.r_[np.zeros(n, dtype=np.int64), hashes]),
                    ],
                    ["row_id", "doc_id", "n_words", "place", "gram"],
                )
                row_id += n

    # One row with place -1 stands for each text, so that texts without hits stay.
    grams = docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(run, "row_id long, doc_id long, n_words long, place long, gram long")
    templates = spark.createDataFrame(_templates(phrases, notices), "gram long, template int, at long, label string, phrase boolean, runs long")
    hits = grams.join(F.broadcast(templates), "gram", "left").where("template is not null or place < 0")
    near = Window.partitionBy("row_id", "template").orderBy("diagonal")
    apart = F.when(F.col("phrase"), 0).otherwise(NEIGHBOURS)
    spans = (
        hits.withColumn("diagonal", F.when(F.col("place") >= 0, F.col("place") - F.col("at")))
        .withColumn("step", F.when(F.col("diagonal") - F.lag("diagonal").over(near) > apart, 1).otherwise(0))
        .withColumn("group", F.sum("step").over(near))
        .groupBy("row_id", "doc_id", "n_words", "template", "label", "phrase", "runs", "group")
        # A run of the template counts once, however often the text repeats it.
        .agg(F.count_distinct("at").alias("covered"), F.min("diagonal").alias("start"))
        .withColumn("share", F.col("covered") / F.col("runs"))
        .withColumn("found", F.col("share") >= F.when(F.col("phrase"), 1.0).otherwise(COVERAGE))
    )
    base = F.col("phrase") & F.col("found")
    joined = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return spans.groupBy("row_id").agg(
        F.first("doc_id").alias("doc_id"),
        F.first("n_words").alias("n_words"),
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.col("found")).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
    ).drop("row_id")
