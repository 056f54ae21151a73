"""PageRank with a proven error bound.

The ranks are a sum of terms: what every vertex starts with, passed on to neighbours 0, 1, 2, ... times, and damped
each time. Terms shrink slowly, but soon they shrink by almost the same factor everywhere. Once
all vertices' factors lie between two bounds, all later terms do too, so the rest of the
sum lies between two geometric series. The iteration stops when these are close enough, long before
the terms themselves are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from repolens.session import ScratchTables


def page_rank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001) -> DataFrame:
    """PageRank of an undirected graph → ``(id, rank)``, each within the relative error ``tolerance``.

    ``vertices`` has ``id``, each value once; ``edges`` has ``src`` and ``dst``, both vertices. Links count once and both
    ways. Vertices without neighbours spread their rank over all vertices, and ranks sum to 1.
    """
    tables = ScratchTables()
    ends = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    links = tables.save(ends, "rank-links")
    degrees = links.groupBy(F.col("src").alias("id")).agg((1 / F.count(F.lit(1))).alias("share"))
    degrees = tables.save(degrees, "rank-shares")
    total, linked = vertices.count(), degrees.count()
    if not total:
        return vertices.select("id", F.lit(0.0).alias("rank"))
    # What every vertex gets regardless of its neighbours; those without any have no more than that.
    start = (1 - damping) / (total - damping * (total - linked))

    def pass_on(terms: DataFrame) -> DataFrame:
        shares = terms.join(degrees, "id").select(F.col("id").alias("src"), (F.col("term") * F.col("share")).alias("part"))
        return links.join(shares, "src").groupBy(F.col("dst").alias("id")).agg((damping * F.sum("part")).alias("term"))

    # Two steps at a time: a graph of two sides swings between them, and its terms shrink evenly only in pairs.
    first = degrees.select("id", F.lit(start).alias("term"))
    once = pass_on(first).select("id", (F.col("term") + start).alias("term"))
    state = tables.save(once.select("id", "term", F.col("term").alias("sum"), F.lit(1.0).alias("factor")), "rank-terms")
    rest = 0.0
    while linked:
        after = pass_on(pass_on(state)).withColumnRenamed("term", "next")
        step = state.join(after, "id").select(
            "id", F.col("next").alias("term"), (F.col("sum") + F.col("next")).alias("sum"), (F.col("next") / F.col("term")).alias("factor")
        )
        before, state = state, tables.save(step, "rank-terms")
        tables.drop(before)
        least, most, weight = state.agg(F.min("factor"), F.max("factor"), F.max(F.col("term") / F.col("sum"))).first()
        if most < 1:
            low, high = least / (1 - least), most / (1 - most)
            rest = (low + high) / 2
            if weight * (high - low) / 2 <= tolerance / 2:
                break
    tables.drop(links, degrees)
    ranks = state.select("id", (F.col("sum") + rest * F.col("term")).alias("rank"))
    return vertices.select("id").join(ranks, "id", "left").select("id", F.coalesce("rank", F.lit(start)).alias("rank"))
