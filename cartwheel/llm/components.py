"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.session import cut_lineage

#: Links that one task handles in a round. Small graphs take few tasks and files.
LINKS_PER_TASK = 250_000


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every id in ``links``.

    ``links`` has ``a`` and ``b``. Every round takes the smallest component among
    an id's neighbours and then follows the component's own component, so the
    number of rounds grows with the logarithm of the longest chain.
    """
    both = cut_lineage(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b").distinct())
    tasks = 1 + both.count() // LINKS_PER_TASK
    both = both.coalesce(tasks)
    state = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("id"), F.least("a", "low").alias("component"))
    while True:
        # Offer each id's component to its neighbours and to its old component.
        held = cut_lineage(state.coalesce(tasks))
        offers = both.join(held, both.b == held.id).select(F.col("a").alias("id"), "component").unionByName(
            both.join(held, both.a == held.id).join(held.select(F.col("id").alias("k"), F.col("component").alias("old")), F.col("b") == F.col("k")).select(F.col("old").alias("id"), "component")
        )
        lowest = offers.groupBy("id").agg(F.min("component").alias("low"))
        nearer = held.join(lowest, "id", "left").select("id", F.col("component").alias("was"), F.least("component", "low").alias("component"))
        nearer = cut_lineage(nearer.coalesce(tasks))
        up = nearer.select(F.col("id").alias("component"), F.col("component").alias("top"))
        state = nearer.join(up, "component", "left").select("id", F.least("component", "top").alias("component"))
        if nearer.where("component <> was").isEmpty():
            return held
