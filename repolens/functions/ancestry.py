"""What a merge adds to a history: ancestors of its other parents that its first parent lacks.

Storing every node's ancestors would take the square of the history. Here only first parents count at
first: they make a forest, and the forest is cut into lines, one from every tip towards the root until it
meets a longer line. A node's first-parent ancestors then are a few (line, depth) pairs, however
long the history, and two histories are compared line by line.

A node reaches a merge either along first parents, which makes it part of the history there anyway, or by a side
parent. The latter are found for each merge by comparing the lines of its side parents with its own;
chains of such steps give every merge that a node came in by. Of these, only merges without another one among their first-parent
ancestors brought the node in; later ones had it already.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from repolens.session import ScratchTables


def _lines(nodes: DataFrame, first_parents: DataFrame, tables: ScratchTables) -> DataFrame:
    """Cut the first-parent forest into lines → ``(id, line, depth)``.

    ``line`` is the farthest tip below the node and ``depth`` its distance to the root. Every round doubles the
    distance that nodes look up and down, so rounds grow with the logarithm of the longest line.
    """
    tip = lambda height, node: F.struct(height.cast("long").alias("height"), node.alias("tip"))
    state = nodes.join(first_parents.withColumnRenamed("parent", "up"), "id", "left")
    state = state.select("id", "up", F.col("up").isNotNull().cast("long").alias("depth"), tip(F.lit(0), F.col("id")).alias("line"))
    state, step, total = tables.save(state, "parent-lines"), 1, nodes.count()
    while state.where("up IS NOT NULL").limit(1).count():
        if step > total:
            raise ValueError("first parents form a cycle")
        below = state.where("up IS NOT NULL").groupBy(F.col("up").alias("id")).agg(
            F.max(tip(F.col("line.height") + step, F.col("line.tip"))).alias("below")
        )
        above = state.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        joined = state.join(below, "id", "left").join(above, "up", "left")
        joined = joined.select(
            "id", F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.greatest("line", "below").alias("line"),
        )
        before, state = state, tables.save(joined, "parent-lines")
        tables.drop(before)
        step *= 2
    return state.select("id", F.col("line.tip").alias("line"), "depth")


def _line_paths(ends: DataFrame, placed: DataFrame, first_parents: DataFrame, tables: ScratchTables) -> DataFrame:
    """First-parent ancestors of the nodes ``ends.id``, themselves included → ``(id, line, start, depth)``.

    Each row covers the nodes of one line from depth ``start`` to ``depth``.
    """
    tops = placed.groupBy("line").agg(F.min_by("id", "depth").alias("id"), F.min("depth").alias("start"))
    above = placed.select(F.col("id").alias("parent"), F.col("line").alias("next_line"), F.col("depth").alias("next_depth"))
    tops = tops.join(first_parents, "id", "left").join(above, "parent", "left").drop("id", "parent")
    tops = tables.save(tops, "line-tops")
    step = tables.save(ends.join(placed, "id").join(tops, "line"), "line-paths")
    parts = []
    while step.limit(1).count():
        parts.append(step)
        following = step.where("next_line IS NOT NULL").select("id", F.col("next_line").alias("line"), F.col("next_depth").alias("depth"))
        step = tables.save(following.join(tops, "line"), "line-paths")
    return reduce(DataFrame.unionByName, parts, step).select("id", "line", "start", "depth")


def brought_in(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """Which nodes each merge brought in → ``(id, merge)``.

    ``nodes`` has ``id``, each value once; ``parents`` has ``id``, ``pos`` and ``parent``, both ends among the nodes, with
    ``pos`` 0 for the first parent. A merge brings in the ancestors of its parents from position 1 on, those parents
    included, that are neither its first parent nor ancestors of it. The graph must not have cycles.
    """
    tables = ScratchTables()
    first_parents = parents.where("pos = 0").select("id", "parent")
    sides = tables.save(parents.where("pos > 0").select(F.col("id").alias("merge"), F.col("parent").alias("id")).distinct(), "side-parents")
    placed = _lines(nodes, first_parents, tables)
    ends = sides.select("id").unionByName(sides.select(F.col("merge").alias("id"))).distinct()
    paths = tables.save(_line_paths(ends, placed, first_parents, tables), "ancestor-lines")

    # Side entries: nodes on a side parent's lines beyond the depth to which the merge itself has them.
    own = paths.select(F.col("id").alias("merge"), "line", F.col("depth").alias("known"))
    ahead = sides.join(paths, "id").join(own, ["merge", "line"], "left")
    low = F.greatest("start", F.coalesce(F.col("known") + 1, F.lit(0)))
    ahead = ahead.where(low <= F.col("depth")).select("merge", "line", F.explode(F.sequence(low, "depth")).alias("depth"))
    entries = tables.save(ahead.join(placed, ["line", "depth"]).select("id", "merge").distinct(), "side-entries")

    onward = entries.select(F.col("id").alias("merge"), F.col("merge").alias("later"))
    position = placed.select(F.col("id").alias("merge"), "line", F.col("depth").alias("at"))
    found, new = entries, entries
    while new.limit(1).count():
        reached = new.join(onward, "merge").select("id", F.col("later").alias("merge")).distinct().join(found, ["id", "merge"], "left_anti")
        known = tables.save(found.unionByName(reached), "merges-reached")
        # A merge had the node already if its first-parent ancestors hold the node or another merge that did.
        holders = known.unionByName(known.select("id", F.col("id").alias("merge")).distinct()).join(position, "merge")
        holders = holders.select("id", "line", "at", F.col("merge").alias("holder"))
        reach = known.join(paths.withColumnRenamed("id", "merge"), "merge")
        late = reach.join(holders, ["id", "line"]).where("at <= depth AND holder != merge").select("id", "merge").distinct()
        earlier, found = found, tables.save(known.join(late, ["id", "merge"], "left_anti"), "merges-found")
        new = found.join(earlier, ["id", "merge"], "left_anti")
    return found
