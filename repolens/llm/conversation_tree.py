"""The tree of conversation openings: which first turns conversations share, and what sharing them saves.

Conversations that begin with the same turns share the nodes of those turns. The tree is built as a burst
trie. Conversations lie in containers, one per opening; an opening that too many conversations share is burst: it
becomes a node of the trie's head, and its conversations move on to a container per next turn. All containers
burst at once, since one count over all openings shows which are too large. What is left of a
container is sorted by turns and swept into nodes, holding one path at a time.

The head stays small whatever the data, because each of its nodes stands for many turns. A conversation is
handled as a whole, like a document, and reduced to hashes and lengths of its turns first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from repolens.session import ScratchTables

_MAX_HEADS = 50_000  # openings in the trie's head
_PIECE_IDS = 5_000  # conversation ids hashed at a time
_ROWS = 10_000

NODE_SCHEMA = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string"
)
_COLUMNS = [part.split()[0] for part in NODE_SCHEMA.split(", ")]


def gather_turns(rows: DataFrame) -> DataFrame:
    """Turns of each conversation in order → ``(conv_id, turns array<struct<role, text>>)``.

    NULL turn numbers come first; equal ones are ordered by role and text. A NULL role or text is
    empty. Repeated rows are repeated turns. Rows without ``conv_id`` are left out.
    """
    text = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    turn = F.struct("turn", text("role"), text("text"))
    gathered = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return gathered.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _turn_marks(conversations: DataFrame) -> DataFrame:
    """Each turn as a 128-bit hash, in two columns, and its number of characters."""
    hashed = lambda lane: F.transform("turns", lambda t: F.xxhash64(F.lit(lane), t["role"], t["text"]))
    chars = F.transform("turns", lambda t: F.char_length(t["text"]))
    return conversations.select("conv_id", hashed(0).alias("low"), hashed(1).alias("high"), chars.alias("chars"))


def _weights(count: int, lane: int) -> np.ndarray:
    """An odd 64-bit factor for every turn position, so that the order of turns matters."""
    x = (np.arange(1, count + 1, dtype=np.uint64) + np.uint64(lane << 40)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(29))) | np.uint64(1)


def _openings(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Where each conversation's turns start in the batch, every turn's position, and 128-bit keys of the openings."""
    sizes = np.diff(batch.column("low").offsets.to_numpy())
    starts = np.append(0, np.cumsum(sizes))
    position = np.arange(starts[-1]) - np.repeat(starts[:-1], sizes)
    keys = []
    for lane, name in enumerate(("low", "high")):
        turns = batch.column(name).flatten().to_numpy().view(np.uint64)
        total = np.append(np.uint64(0), np.cumsum(turns * _weights(position.max(initial=0) + 1, lane)[position], dtype=np.uint64))
        keys.append((total[1:] - np.repeat(total[starts[:-1]], sizes)).view(np.int64))
    return starts, position, keys


def _list_openings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts, position, keys = _openings(batch)
        parents = [np.where(position > 0, np.append(0, key[:-1])[: len(key)], 0) for key in keys]
        columns = [*keys, *parents, position + 1, batch.column("chars").flatten().cast(pa.int64())]
        ids = batch.column("conv_id").take(pa.array(np.repeat(np.arange(batch.num_rows), np.diff(starts))))
        yield pa.RecordBatch.from_arrays(
            [*map(pa.array, columns), ids], ["low", "high", "parent_low", "parent_high", "depth", "chars", "conv_id"]
        )


@dataclass(slots=True)
class _Node:
    """A node of the tree while its subtree is being gathered."""

    depth: int
    chars: int
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: hashlib._Hash | None = None
    children: list[_Node] = field(default_factory=list)

    def end(self, conv_id: int) -> None:
        """Add a conversation that ends here; they must come in ascending order."""
        if self.ends is None:
            self.ends = hashlib.sha256(str(conv_id).encode())
        else:
            self.ends.update(f",{conv_id}".encode())
        self.n_convs += 1
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)

    def close(self) -> None:
        self.saved += (self.n_convs - 1) * self.chars
        self.n_leaves = self.n_leaves or 1

    def add(self, child: _Node) -> None:
        self.conv_id = child.conv_id if self.conv_id is None else min(self.conv_id, child.conv_id)
        self.n_convs += child.n_convs
        self.n_children += 1
        self.n_leaves += child.n_leaves
        self.saved += child.saved
        self.children.append(child)

    def row(self, parent_conv_id: int | None) -> tuple:
        digest = (self.ends or hashlib.sha256()).hexdigest()
        return (self.conv_id, self.depth, parent_conv_id, self.n_convs, self.n_children, self.n_leaves, self.saved, digest)


def _sweep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn sorted containers into nodes. A container's top node also carries the key of the opening above it."""
    rows: list[tuple] = []
    path: list[_Node] = []
    container = before = above = None

    def close_to(depth: int) -> None:
        while len(path) > depth:
            node = path.pop()
            node.close()
            rows.extend((*child.row(node.conv_id), None, None) for child in node.children)
            node.children.clear()
            if path:
                path[-1].add(node)
            else:
                rows.append((*node.row(above[2]), *above[:2]))

    def flush() -> pa.RecordBatch:
        names = [*_COLUMNS, "head_low", "head_high"]
        types = [pa.string() if name == "ends_sha256" else pa.int64() for name in names]
        batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
        rows.clear()
        return batch

    for batch in batches:
        for row in batch.to_pylist():
            key, turns = (row["low"], row["high"]), row["turns"]
            shared = 0
            if key == container:
                while shared < min(len(turns), len(before)) and turns[shared] == before[shared]:
                    shared += 1
                shared //= 2
            close_to(shared)
            container, before = key, turns
            above = row["head_low"], row["head_high"], row["head_conv_id"]
            for at in range(shared, len(turns) // 2):
                path.append(_Node(row["skipped"] + at + 1, row["chars"][at]))
            path[-1].end(row["conv_id"])
            if len(rows) >= _ROWS:
                yield flush()
    close_to(0)
    if rows:
        yield flush()


def _join_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join sorted conversation ids of each opening to longer texts, so that hashing them in one place is cheap."""
    for batch in batches:
        low, high, ids = (batch.column(i).to_pylist() for i in range(3))
        pieces, at = [], 0
        while at < len(ids):
            end = at + 1
            while end < min(len(ids), at + _PIECE_IDS) and (low[end], high[end]) == (low[at], high[at]):
                end += 1
            pieces.append((low[at], high[at], ids[at], ",".join(map(str, ids[at:end]))))
            at = end
        if pieces:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*pieces)], ["low", "high", "first", "ids"])


def _hash_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, digest, done = None, None, []
    for batch in batches:
        for row in batch.to_pylist():
            if (row["low"], row["high"]) == key:
                digest.update(f",{row['ids']}".encode())
            else:
                if key:
                    done.append((*key, digest.hexdigest()))
                key, digest = (row["low"], row["high"]), hashlib.sha256(row["ids"].encode())
    if key:
        done.append((*key, digest.hexdigest()))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["low", "high", "sha256"])


def opening_tree(conversations: DataFrame, container_size: int = 256) -> DataFrame:
    """All nodes of the tree of openings → ``NODE_SCHEMA``, one row per node.

    ``conversations`` has ``conv_id``, each value once and never NULL, and ``turns`` as :func:`gather_turns`
    returns them. Turns are equal if role and text are. A node is an opening of
    ``depth`` turns; its members are the conversations that begin with it, and all belong to the root, also those without turns.

    - ``conv_id``, ``parent_conv_id``: smallest member of the node and of its parent (NULL for the root).
    - ``n_convs``, ``n_children``: members and child nodes.
    - ``n_leaves``: nodes without children in the subtree, itself included.
    - ``saved_tokens``: characters that the subtree's last turns need not be stored again for.
    - ``ends_sha256``: hash of the ids of members that end at the node, ascending and joined by commas.

    An empty table has no nodes. An opening bursts beyond ``container_size`` conversations, or
    beyond a 50,000th of all turns if that is more, which bounds the head.
    """
    spark, tables = conversations.sparkSession, ScratchTables()
    marks = tables.save(_turn_marks(conversations), "conversation-marks")
    total = marks.agg(F.count("conv_id"), F.min("conv_id"), F.sum(F.size("low"))).first()
    n_convs, first, n_turns = total
    if not n_convs:
        return spark.createDataFrame([], NODE_SCHEMA)
    limit = max(container_size, -(-n_turns // _MAX_HEADS))
    openings = marks.mapInArrow(
        _list_openings, "low long, high long, parent_low long, parent_high long, depth long, chars long, conv_id long"
    )
    shared = openings.groupBy("low", "high").agg(
        F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.first("chars").alias("chars"), F.struct(F.first("parent_low"), F.first("parent_high")).alias("parent"),
    )
    large = shared.where(F.col("n") > limit).collect()  # at most _MAX_HEADS rows
    heads = {(r["low"], r["high"]): r for r in large}
    first_of = {(0, 0): first} | {key: r["conv_id"] for key, r in heads.items()}

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Put each conversation's turns below the head into the container of its first such turn."""
        names = ["low", "high", "head_low", "head_high", "head_conv_id", "skipped", "turns", "chars", "conv_id"]
        types = [*[pa.int64()] * 6, pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64()]
        for batch in batches:
            starts, _, (low, high) = _openings(batch)
            rows, ids = [], batch.column("conv_id").to_pylist()
            for i, (a, b, chars) in enumerate(zip(batch.column("low"), batch.column("high"), batch.column("chars"))):
                keys = list(zip(low[starts[i] : starts[i + 1]].tolist(), high[starts[i] : starts[i + 1]].tolist()))
                skipped = next((d for d, key in enumerate(keys) if key not in heads), len(keys))
                above = keys[skipped - 1] if skipped else (0, 0)
                turns = [x for pair in zip(a.as_py()[skipped:], b.as_py()[skipped:]) for x in pair]
                own = keys[skipped] if turns else (None, None)
                rows.append((*own, *above, first_of[above], skipped, turns, chars.as_py()[skipped:], ids[i]))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    container_schema = (
        "low long, high long, head_low long, head_high long, head_conv_id long, skipped long, "
        "turns array<long>, chars array<long>, conv_id long"
    )
    placed = tables.save(marks.mapInArrow(fill, container_schema), "conversation-containers")
    tables.drop(marks)
    contained = placed.where("low IS NOT NULL").repartition("low", "high")
    nodes = contained.sortWithinPartitions("low", "high", "turns", "conv_id").mapInArrow(
        _sweep, f"{NODE_SCHEMA}, head_low long, head_high long"
    )
    nodes = tables.save(nodes, "conversation-nodes")

    # Conversations that end in the head: ids are put in order slice by slice, then hashed per opening.
    ended = placed.where("low IS NULL").select("head_low", "head_high", "conv_id")
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = ended.repartitionByRange(slices, "head_low", "head_high", "conv_id").sortWithinPartitions("head_low", "head_high", "conv_id")
    pieces = pieces.mapInArrow(_join_ids, "low long, high long, first long, ids string").repartition("low", "high")
    digests = pieces.sortWithinPartitions("low", "high", "first").mapInArrow(_hash_pieces, "low long, high long, sha256 string")
    ends = {(r["low"], r["high"]): r["sha256"] for r in digests.collect()}
    below = nodes.where("head_low IS NOT NULL").groupBy("head_low", "head_high").agg(
        F.count(F.lit(1)), F.sum("n_leaves"), F.sum("saved_tokens")
    ).collect()
    tables.drop(placed)

    # Roll the containers' totals up the head, deepest openings first.
    totals = {key: [0, 0, 0] for key in first_of} | {(r[0], r[1]): list(r[2:]) for r in below}
    rows = []
    for key, r in sorted(heads.items(), key=lambda item: -item[1]["depth"]):
        children, leaves, saved = totals[key]
        leaves, saved = leaves or 1, saved + (r["n"] - 1) * r["chars"]
        parent = totals[tuple(r["parent"])]
        parent[0], parent[1], parent[2] = parent[0] + 1, parent[1] + leaves, parent[2] + saved
        digest = ends.get(key, hashlib.sha256().hexdigest())
        rows.append((r["conv_id"], r["depth"], first_of[tuple(r["parent"])], r["n"], children, leaves, saved, digest))
    children, leaves, saved = totals[0, 0]
    rows.append((first, 0, None, n_convs, children, leaves or 1, saved, ends.get((0, 0), hashlib.sha256().hexdigest())))
    return nodes.select(_COLUMNS).unionByName(spark.createDataFrame(rows, NODE_SCHEMA))
