"""Graph algorithms over graphs held as DataFrames.

Connected components merge neighbours in random order until no link is left. Longest ancestor chains use pointer jumping along
single-parent chains and path doubling between roots and merges. Every round's
result is written to the session's shared checkpoint folder and read back, so
neither the plan nor its size estimates grow with the rounds, and a lost
executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from repolens.session import ScratchTables, checkpoint_root, materialize


def _saved(purpose: str):
    """Cut the lineage of one round's result by writing it to the shared folder."""
    return lambda df: materialize(df, purpose)


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest id of its component.

    ``vertices`` has a column ``id``; ``edges`` has ``src`` and ``dst`` and is
    taken as undirected. Ids may be of any orderable type. Returns ``(id, component)``.

    Each round every vertex that still has a link merges into the first of its
    neighbours and itself, in an order drawn anew for the round; links then join the
    merged vertices, and loops and repeats go. A fixed share of the vertices disappears
    per round on average, whatever the shape of the graph, so even one long chain
    needs only about the logarithm of its length. The rounds end when no link is left.
    """
    spark, tables = vertices.sparkSession, ScratchTables()
    checkpoint_root(spark)
    links = tables.save(_both_ways(edges), "component-links")
    merges: list[DataFrame] = []
    while links.limit(1).count():
        drawn = len(merges)
        by_draw = lambda c: F.struct(F.xxhash64(c, F.lit(drawn)).alias("draw"), F.col(c).alias("id"))
        first = links.groupBy("src").agg(F.min(by_draw("dst")).alias("first"))
        into = first.select(F.col("src").alias("id"), F.least("first", by_draw("src"))["id"].alias("into"))
        merges.append(tables.save(into, "component-merges"))
        src = merges[-1].select(F.col("id").alias("src"), F.col("into").alias("s"))
        dst = merges[-1].select(F.col("id").alias("dst"), F.col("into").alias("d"))
        joined = links.join(src, "src").join(dst, "dst").select(F.col("s").alias("src"), F.col("d").alias("dst"))
        before, links = links, tables.save(joined.where("src != dst").distinct(), "component-links")
        tables.drop(before)
    ids = vertices.select("id").distinct()
    if not merges:
        return ids.select("id", F.col("id").alias("component"))

    # Follow the merges from the last round back to the first.
    roots = merges.pop()
    while merges:
        later = roots.select(F.col("id").alias("into"), F.col("into").alias("root"))
        earlier = merges.pop()
        after = earlier.join(later, "into", "left").select("id", F.coalesce("root", "into").alias("into"))
        before, roots = roots, tables.save(after, "component-merges")
        tables.drop(before, earlier)
    smallest = roots.groupBy("into").agg(F.min("id").alias("component"))
    labels = roots.join(smallest, "into").select("id", "component")
    return ids.join(labels, "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def _both_ways(edges: DataFrame) -> DataFrame:
    there = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    return there.unionByName(there.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def _jump_to_heads(pointers: DataFrame, total: int, max_rounds: int) -> DataFrame:
    """Follow single-parent pointers up to the first node that has none.

    ``pointers`` holds ``(v, t, d)``: node ``v`` has exactly one parent and
    ``t`` lies ``d`` steps above it. Pointer jumping replaces ``t`` by ``t``'s
    own target each round, so a chain of length L resolves in about log2(L)
    rounds while every node keeps a single row. Returns ``(v, t, d)`` with
    ``t`` a node that is not in ``pointers`` (a root or a merge); on a cycle of
    single-parent nodes ``d`` passes ``total`` instead.
    """
    for _ in range(max_rounds):
        ahead = pointers.select(F.col("v").alias("t"), F.col("t").alias("t2"), F.col("d").alias("d2"))
        pointers = (
            pointers.join(ahead, "t", "left")
            .select(
                "v",
                F.coalesce("t2", "t").alias("t"),
                (F.col("d") + F.coalesce("d2", F.lit(0))).alias("d"),
                F.col("t2").isNotNull().alias("moved"),
            )
            .transform(_saved("chain-pointers"))
        )
        if pointers.where(F.col("moved") & (F.col("d") <= total)).limit(1).count() == 0:
            return pointers.drop("moved")
    raise RuntimeError(f"parent chains did not resolve within {max_rounds} rounds")


def _longest_weighted_paths(
    node_ids: DataFrame, links: DataFrame, tainted: DataFrame, total: int, max_rounds: int
) -> DataFrame:
    """Longest weighted path to a node without links, for every node of a small DAG.

    ``links`` holds ``(v, a, d)``: ``v`` lies ``d`` steps below ``a``;
    ``tainted`` lists nodes known to lie below a cycle. Path doubling: every
    unsettled node keeps its frontier, pairs ``(ancestor, distance)`` of
    unsettled ancestors with the longest known distance, and ``best``, the
    longest path found through settled ancestors. Each round replaces every
    frontier ancestor by that ancestor's own frontier, so a chain of k links
    settles in about log2(k) rounds. A node settles when its frontier is
    empty. A distance beyond ``total`` can only come from a cycle: such nodes,
    and every node that reaches them, are marked and left out.
    Returns ``(id, depth)``.
    """
    frontier = links.groupBy("v", "a").agg(F.max("d").alias("d")).transform(_saved("chain-frontier"))
    state = (
        node_ids.select(F.col("id").alias("v"))
        .join(tainted.select("v", F.lit(True).alias("t")), "v", "left")
        .select("v", F.lit(0).cast("long").alias("best"), F.coalesce("t", F.lit(False)).alias("bad"))
        .transform(_saved("chain-state"))
    )
    for _ in range(max_rounds):
        waiting = frontier.select("v").distinct().withColumn("waiting", F.lit(True))
        status = state.join(waiting, "v", "left").withColumn("waiting", F.coalesce("waiting", F.lit(False)))
        ancestors = status.select(
            F.col("v").alias("a"), F.col("best").alias("a_best"),
            F.col("waiting").alias("a_waiting"), F.col("bad").alias("a_bad"),
        )
        step = frontier.join(ancestors, "a")
        gains = step.groupBy("v").agg(
            F.max(F.col("d") + F.col("a_best")).alias("gain"),
            F.bool_or(F.col("a_bad") | (F.col("d") > total)).alias("tainted"),
        )
        state = (
            status.join(gains, "v", "left")
            .select(
                "v",
                F.greatest("best", F.coalesce("gain", F.lit(0))).alias("best"),
                (F.col("bad") | F.coalesce("tainted", F.lit(False))).alias("bad"),
            )
            .transform(_saved("chain-state"))
        )
        later = frontier.select(F.col("v").alias("a"), F.col("a").alias("a2"), F.col("d").alias("d2"))
        live = state.where(~F.col("bad")).select("v")
        frontier = (
            step.where(F.col("a_waiting") & ~F.col("a_bad"))
            .select("v", "a", "d")
            .join(live, "v", "left_semi")
            .join(later, "a")
            .groupBy("v", F.col("a2").alias("a"))
            .agg(F.max(F.col("d") + F.col("d2")).alias("d"))
            .transform(_saved("chain-frontier"))
        )
        if frontier.limit(1).count() == 0:
            return state.where(~F.col("bad")).select(F.col("v").alias("id"), F.col("best").alias("depth"))
    raise RuntimeError(f"ancestor chains did not settle within {max_rounds} rounds")


def longest_ancestor_chains(nodes: DataFrame, edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Length of the longest chain of ancestors of every node of a DAG.

    ``nodes`` has ``id``; ``edges`` has ``child`` and ``parent`` (both nodes).
    A node without parents has depth 0, otherwise 1 + the largest depth of its
    parents. Nodes on a cycle, and every node that reaches one, are left out.
    Returns ``(id, depth)``.

    Most nodes of a commit history have exactly one parent, and their depth is
    the depth of the first root or merge above them plus the steps to it.
    Those steps come from pointer jumping, one row per node. Only roots and
    merges then need the longest-path search, over links that skip the
    single-parent chains; its frontiers grow with the number of merges and
    the width of the history, not with the number of nodes.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    node_ids = nodes.select("id").distinct()
    total = node_ids.count()
    links = edges.select(F.col("child").alias("v"), F.col("parent").alias("a")).distinct()
    parents = links.groupBy("v").agg(F.count(F.lit(1)).alias("k"))
    single = parents.where(F.col("k") == 1).select("v")
    pointers = (
        links.join(single, "v", "left_semi")
        .select("v", F.col("a").alias("t"), F.lit(1).cast("long").alias("d"))
        .transform(_saved("chain-pointers"))
    )
    heads = _jump_to_heads(pointers, total, max_rounds)
    resolved = heads.where(F.col("d") <= total)
    lost = heads.where(F.col("d") > total).select("v")

    # Links from each merge to the heads above its parents.
    merges = parents.where(F.col("k") > 1).select("v")
    above = resolved.select(F.col("v").alias("a"), F.col("t").alias("head"), F.col("d").alias("steps"))
    merge_links = links.join(merges, "v", "left_semi").join(above, "a", "left").select(
        "v",
        F.coalesce("head", "a").alias("a"),
        (F.coalesce("steps", F.lit(0)) + 1).alias("d"),
    )
    # A merge with a parent that never reached a root or merge lies below a cycle.
    merges_below_cycles = (
        links.join(merges, "v", "left_semi")
        .join(lost.withColumnRenamed("v", "a"), "a", "left_semi")
        .select("v")
        .distinct()
    )
    heads_only = node_ids.join(single.withColumnRenamed("v", "id"), "id", "left_anti")
    head_depths = _longest_weighted_paths(
        heads_only, merge_links, merges_below_cycles, total, max_rounds
    )

    chain_depths = resolved.join(
        head_depths.select(F.col("id").alias("t"), F.col("depth").alias("head_depth")), "t"
    ).select(F.col("v").alias("id"), (F.col("head_depth") + F.col("d")).alias("depth"))
    return head_depths.unionByName(chain_depths)
