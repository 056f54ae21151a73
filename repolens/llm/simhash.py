"""Near-duplicate documents by SimHash.

A document's 64-bit fingerprint has a bit set where more than half of its shingles'
hashes do. Similar texts differ in few bits. Fingerprints within ``max_bits`` are found by multi-index
hashing: cut into segments, two such fingerprints must be close in one of
them, so each fingerprint is filed under every segment's value and looked up under the values in a
small Hamming ball around it. Each match's full distance is then verified.
Linked fingerprints form groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from repolens.functions.graph import connected_components
from repolens.llm.batches import text_groups
from repolens.session import materialize

_SEED = 42
_BLOCK = 1 << 16  # shingles whose bits are counted at a time


def fingerprint(text: str, words: int = 3) -> int:
    """The unsigned fingerprint of a text's word shingles; 0 for a text without words.

    Letters A-Z are lower-cased, words end at ASCII white space, repeats count, and a text of
    fewer words is one shingle.
    """
    found = text.encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(word) + 1 for word in found])
    starts = [0, *ends[:-1].tolist()]
    size = min(words, len(found))
    spans = zip(starts, (ends[size - 1 :] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], _SEED) for a, b in spans], np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _BLOCK):
        octets = hashes[at : at + _BLOCK].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """Fingerprint every whole text → ``(doc_id, fingerprint)``, the 64 bits as a signed long.

    A NULL text counts as empty. Repeated rows and NULL ids are kept.
    """
    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in text_groups(batches):
            values = np.array([fingerprint(text, words) for text in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(values)], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(compute, "doc_id long, fingerprint long")


def close_pairs(marks: DataFrame, max_bits: int = 3, segments: int = 2) -> DataFrame:
    """Pairs of distinct fingerprints that differ in at most ``max_bits`` bits → ``(src, dst)``.

    ``marks`` has ``fingerprint``, each value once. If two fingerprints differ in ``max_bits`` bits, then in
    some segment they differ in at most ``max_bits // segments``. Of two values that differ, one is reached from the other
    by changing bits, so lookups only set bits that are 0 and clear as many or fewer that are 1: either
    side finds the other that way.
    """
    width, radius = 64 // segments, max_bits // segments
    part = lambda i: F.shiftrightunsigned("fingerprint", i * width).bitwiseAND((1 << width) - 1)
    filed = [F.struct(F.lit(i).alias("segment"), part(i).alias("value")) for i in range(segments)]
    looked_up = []
    for i in range(segments):
        for flips in range(radius + 1):
            for bits in combinations(range(width), flips):
                mask = sum(1 << bit for bit in bits)
                ones = F.bit_count(part(i).bitwiseAND(mask))
                # The side with fewer ones among the changed bits looks up the other; on a tie both do.
                key = F.struct(F.lit(i).alias("segment"), part(i).bitwiseXOR(mask).alias("value"))
                looked_up.append(F.when(ones * 2 <= flips, key))
    table = marks.select(F.explode(F.array(*filed)).alias("key"), F.col("fingerprint").alias("dst"))
    lookups = marks.select(F.explode(F.array_compact(F.array(*looked_up))).alias("key"), F.col("fingerprint").alias("src"))
    near = (lookups["src"] != table["dst"]) & (F.bit_count(lookups["src"].bitwiseXOR(table["dst"])) <= max_bits)
    return lookups.join(table, (lookups["key"] == table["key"]) & near).select("src", "dst")


def near_duplicate_groups(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked → ``(doc_id, fingerprint, component_id)``.

    Fingerprints link at ``max_bits`` or fewer differing bits, and links chain. ``fingerprint`` is 16
    lowercase hex digits; ``component_id`` is the smallest document id of the group, the document itself included.
    Texts without words have the fingerprint 0 and link like any other. Rows without an
    id get NULL as ``component_id`` only if no document of their group has one.
    """
    marked = materialize(fingerprints(docs, words), "fingerprints")
    # Copies share a fingerprint; from here on each fingerprint is one row with its smallest document.
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    pairs = close_pairs(distinct, max_bits)
    groups = connected_components(distinct.select(F.col("fingerprint").alias("id")), pairs)
    named = distinct.join(groups, distinct["fingerprint"] == groups["id"])
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    member = named.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(member, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """Drop all documents of a group but the one with the smallest id; all columns as they were.

    Rows without an id are kept. Of rows with the same id and group all are kept.
    """
    groups = near_duplicate_groups(docs, words, max_bits)
    dropped = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")
