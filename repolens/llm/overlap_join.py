"""Similarity join of documents by the word n-grams they share.

Documents and n-grams form a sparse matrix of zeros and ones, and the product of the matrix with its transpose
holds every pair's overlap. It is worked out block by block, rare columns first:

- An n-gram of one document adds to no overlap. Documents with too many of them for any partner are set aside,
  most after a first block of columns, and such columns go.
- Two similar documents share an n-gram among the rarest of both. Only these columns are multiplied to
  find pairs. A pair is discarded if the n-grams that come before the shared one, or the bits in which two short
  parity marks of the sets differ, exceed what the two sizes allow to differ.
- For pairs that are left, overlaps are counted in two more blocks, with a size bound between them.

Many documents can share a column without multiplying out all their pairs. Each column first
compares its documents with two of them. Documents linked that way are one group, and only pairs that
could still join two groups follow.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from repolens.functions.graph import connected_components
from repolens.session import ScratchTables

_CHUNK_DOCS = 1000
_FIRST_BLOCK = 0.3  # share of the columns that decide which documents are set aside
_PARITY_WORDS = 4  # 64-bit words of a set's parity mark
_SEED = 42


def word_ngrams(text: str, words: int = 5) -> np.ndarray:
    """Hashes of a text's distinct word n-grams, ascending, as signed 64-bit numbers.

    Letters A-Z are lower-cased and words end at ASCII white space. Fewer words are one n-gram,
    and a text without words has none.
    """
    found = text.encode("utf-8", "replace").lower().split()
    if not found:
        return np.zeros(0, np.int64)
    digest = xxhash.xxh64_intdigest
    marks = np.fromiter((digest(word, _SEED) for word in found), np.uint64, len(found))
    size = min(words, len(found))
    total = np.full(len(found) - size + 1, size, np.uint64)
    for i in range(size):
        total = (total ^ (total >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + marks[i : i + len(total)]
    total = (total ^ (total >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.unique((total ^ (total >> np.uint64(31))).view(np.int64))


def _deal(docs: DataFrame) -> DataFrame:
    """Deal documents into chunks of about the same number → ``(chunk, doc_id, text)``.

    Each chunk asks once for an n-gram's frequency however many of its documents have it, so a
    frequent n-gram costs a row per chunk, not per document.
    """
    chunks = -(-docs.count() // _CHUNK_DOCS) or 1
    key = F.xxhash64(F.coalesce("doc_id", F.xxhash64("text")))
    return docs.select(F.pmod(key, F.lit(chunks)).alias("chunk"), "doc_id", "text")


def _frequencies(dealt: DataFrame, words: int, below: int) -> DataFrame:
    """For each chunk, how often its n-grams with hashes up to ``below`` occur in all chunks, if more than once."""

    def ask(table: pa.Table) -> pa.Table:
        found = np.concatenate([word_ngrams(text.as_py() or "", words) for text in table["text"]])
        grams, counts = np.unique(found[found <= below], return_counts=True)
        return pa.table({"chunk": np.full(len(grams), table["chunk"][0].as_py()), "gram": grams, "n": counts.astype(np.int32)})

    asked = dealt.groupBy("chunk").applyInArrow(ask, "chunk long, gram long, n int")
    frequency = F.expr("sum(n) OVER (PARTITION BY gram)").alias("frequency")
    return asked.select("chunk", "gram", frequency).where("frequency > 1")


def _look_up(grams: np.ndarray, answer: pa.Table) -> np.ndarray:
    """Frequencies of the n-grams, 0 for those that occur once. The answer is sorted by n-gram."""
    known = answer["gram"].to_numpy()
    at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
    return np.where(known[at] == grams, answer["frequency"].to_numpy()[at], 0) if len(known) else np.zeros(len(grams), np.int64)


def _set_aside(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Count every document's n-grams and set aside documents that cannot have a partner → ``(doc_id, n, text)``.

    Looks at one block of columns only. A document with more n-grams of its own there than may differ in all is set
    aside: its ``text`` is NULL, as it is for texts without words.
    """
    dealt = _deal(docs)
    below = int((_FIRST_BLOCK - 0.5) * 2**64)

    def choose(part: pa.Table, answer: pa.Table) -> pa.Table:
        answer = answer.sort_by("gram")
        sizes, out = [], []
        for text in part["text"]:
            grams = word_ngrams(text.as_py() or "", words)
            own = int((_look_up(grams[grams <= below], answer) == 0).sum())
            sizes.append(len(grams))
            out.append(len(grams) == 0 or 100 * (len(grams) - own) < percent * len(grams))
        texts = pa.compute.if_else(pa.array(out), None, part["text"].combine_chunks())
        return pa.table({"doc_id": part["doc_id"].cast(pa.int64()), "n": pa.array(sizes, pa.int64()), "text": texts})

    answers = _frequencies(dealt, words, below)
    return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(choose, "doc_id long, n long, text string")


def _parity(grams: np.ndarray) -> np.ndarray:
    """A short mark of a set: each n-gram flips one bit, so marks differ in no more bits than sets in n-grams."""
    flipped = np.bincount((grams & (64 * _PARITY_WORDS - 1)), minlength=64 * _PARITY_WORDS) & 1
    return np.packbits(flipped.astype(np.uint8)).view(np.int64)


def _shared_ngrams(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The n-grams that each document shares with others → ``(doc_id, n, set_id, parity, grams)``.

    ``grams`` is ordered from rare to frequent, the same way in all documents. It is NULL, like ``set_id`` and ``parity``, where
    fewer than ``percent`` of the n-grams occur in other documents. Equal sets have equal ``set_id``.
    """
    dealt = _deal(docs)

    def choose(part: pa.Table, answer: pa.Table) -> pa.Table:
        answer = answer.sort_by("gram")
        sizes, sets, marks, kept = [], [], [], []
        for text in part["text"]:
            grams = word_ngrams(text.as_py(), words)
            often = _look_up(grams, answer)
            shared = grams[often > 0]
            enough = 100 * len(shared) >= percent * len(grams)
            sizes.append(len(grams))
            sets.append(xxhash.xxh3_128_digest(grams.tobytes()) if enough else None)
            marks.append(_parity(grams) if enough else None)
            kept.append(shared[np.lexsort((shared, often[often > 0]))] if enough else None)
        return pa.table({
            "doc_id": part["doc_id"], "n": pa.array(sizes, pa.int64()),
            "set_id": pa.array(sets, pa.binary()), "parity": pa.array(marks, pa.list_(pa.int64())),
            "grams": pa.array(kept, pa.list_(pa.int64())),
        })

    answers = _frequencies(dealt, words, 2**63 - 1)
    schema = "doc_id long, n long, set_id binary, parity array<long>, grams array<long>"
    return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(choose, schema)


def _least_overlap(a: Column, b: Column, percent: int) -> Column:
    """The smallest overlap with which sets of these sizes are similar."""
    return F.ceil(percent * (a + b) / (100 + percent))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``(src, dst)`` whose sets are similar, their overlap counted in two blocks of columns."""
    side = lambda end: sets.select(F.col("set_id").alias(end), F.col("n").alias(f"{end}_n"), F.col("grams").alias(f"{end}_grams"))
    rows = pairs.distinct().join(side("src"), "src").join(side("dst"), "dst")
    least = _least_overlap(F.col("src_n"), F.col("dst_n"), percent)
    longer = F.greatest(F.size("src_grams"), F.size("dst_grams"))
    half = F.floor(longer / 2).cast("int")
    rare = F.size(F.array_intersect(F.slice("src_grams", F.lit(1), half), F.slice("dst_grams", F.lit(1), half)))
    overlap = F.when(rare + longer - half >= least, F.size(F.array_intersect("src_grams", "dst_grams")))
    return rows.where(overlap >= least).select("src", "dst")


def _links(sets: DataFrame, percent: int, tables: ScratchTables) -> DataFrame:
    """Groups of similar sets → ``(id, component)`` by ``set_id``."""
    # Positions count the n-grams that no other document has; they come first.
    alone = F.col("n") - F.size("grams")
    last = F.col("n") - F.ceil(F.col("n") * percent / 100)
    rare = F.slice("grams", F.lit(1), (last - alone + 1).cast("int"))
    heads = sets.select("set_id", "n", "parity", alone.alias("alone"), F.posexplode(rare).alias("at", "gram"))
    heads = tables.save(heads.select("gram", "set_id", "n", "parity", (F.col("alone") + F.col("at")).alias("pos")), "rare-columns")

    def renamed(rows: DataFrame, suffix: str) -> DataFrame:
        return rows.select("gram", *[F.col(c).alias(f"{c}_{suffix}") for c in rows.columns if c != "gram"])

    def may_match(a: DataFrame, b: DataFrame) -> DataFrame:
        """Pairs with a shared column that neither the n-grams before it nor the parity marks rule out."""
        rows = renamed(a, "a").join(renamed(b, "b"), "gram")
        both = F.col("n_a") + F.col("n_b")
        differing = both - 2 * _least_overlap(F.col("n_a"), F.col("n_b"), percent)
        flipped = sum(F.bit_count(F.col("parity_a")[i].bitwiseXOR(F.col("parity_b")[i])) for i in range(_PARITY_WORDS))
        near = (F.col("pos_a") + F.col("pos_b") <= differing) & (flipped <= differing)
        return rows.where((F.col("set_id_a") != F.col("set_id_b")) & near)

    ends = [F.least("set_id_a", "set_id_b").alias("src"), F.greatest("set_id_a", "set_id_b").alias("dst")]
    member = F.struct("set_id", "n", "parity", "pos")
    centre, drawn = F.min_by(member, F.struct("pos", "set_id")), F.min_by(member, F.xxhash64("gram", "set_id"))
    columns = heads.groupBy("gram").agg(F.count(F.lit(1)).alias("members"), centre.alias("centre"), drawn.alias("drawn"))
    columns = tables.save(columns.where("members > 1"), "column-centres")
    leaders = columns.select("gram", F.explode(F.array_distinct(F.array("centre", "drawn"))).alias("leader")).select("gram", "leader.*")
    links = _similar(may_match(heads, leaders).select(ends), sets, percent)
    ids = sets.select(F.col("set_id").alias("id"))
    links = tables.save(links, "first-links")
    groups = tables.save(connected_components(ids, links), "first-groups")

    # What can still join two groups: pairs in which one set is outside the column's main group.
    grouped = heads.join(groups.withColumnRenamed("id", "set_id"), "set_id")
    main = columns.select("gram", F.col("centre.set_id").alias("id")).join(groups, "id").select("gram", F.col("component").alias("main"))
    grouped = grouped.join(main, "gram").withColumn("outside", F.col("component") != F.col("main")).drop("main")
    mixed = grouped.where("outside").select("gram").distinct()
    grouped = tables.save(grouped.join(mixed, "gram", "left_semi"), "open-columns")
    tables.drop(heads, columns, links)
    # Of two positions that add up to at most what may differ, one is at most half of it.
    early = grouped.where(F.col("pos") * 2 <= F.col("n") * (100 - percent) / percent)
    rest = may_match(early.where("outside"), grouped).unionByName(may_match(early.where("NOT outside"), grouped.where("outside")))
    links = _similar(rest.where("component_a != component_b").select(ends), sets, percent)
    named = lambda end: groups.select(F.col("id").alias(end), F.col("component").alias(f"{end}_group"))
    joining = links.join(named("src"), "src").join(named("dst"), "dst")
    joining = joining.select(F.col("src_group").alias("src"), F.col("dst_group").alias("dst"))
    joining = tables.save(joining, "last-links")
    tables.drop(grouped)
    merged = connected_components(groups.select(F.col("component").alias("id")), joining)
    merged = merged.select(F.col("id").alias("component"), F.col("component").alias("merged"))
    return groups.join(merged, "component").select("id", F.col("merged").alias("component"))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word n-grams are similar → ``(doc_id, n_shingles, component_id)``.

    Two documents link when ``percent`` or more of the n-grams that either has are in both, and links chain.
    ``n_shingles`` is the size of the set; ``component_id`` the smallest document id of the group, the document
    itself included. Texts without words, and NULL ones, link with nothing. Repeated rows link with each other. Rows
    without an id get NULL as ``component_id`` only if no document of their group has one.
    """
    tables = ScratchTables()
    counted = tables.save(_set_aside(docs.select("doc_id", "text"), words, percent), "counted-ngrams")
    marked = tables.save(_shared_ngrams(counted.where("text IS NOT NULL"), words, percent), "shared-ngrams")
    equal = marked.where("grams IS NOT NULL").groupBy("set_id")
    sets = tables.save(
        equal.agg(F.min("doc_id").alias("first"), *[F.first(c).alias(c) for c in ("n", "parity", "grams")]), "ngram-sets"
    )
    groups = _links(sets, percent, tables)
    named = sets.select("set_id", "first").join(groups, sets["set_id"] == groups["id"]).drop("id")
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    member = named.join(smallest, "component").select("set_id", "component_id")
    size = F.col("n").alias("n_shingles")
    alone = counted.where("text IS NULL").unionByName(marked.where("grams IS NULL"), allowMissingColumns=True)
    alone = alone.select("doc_id", size, F.col("doc_id").alias("component_id"))
    return alone.unionByName(marked.join(member, "set_id").select("doc_id", size, "component_id"))
