"""Removal of text that already occurred earlier in the corpus, exact to the byte.

A byte goes if a string of ``length`` bytes that covers it also starts earlier. In terms of suffix
arrays: a position's longest previous factor, the longest string there that also starts at a smaller position, is at least
``length`` long. Sorted by text with ties by position, the left neighbour of equal text is the previous smaller position,
so neighbours give the factor.

One suffix array over a corpus would not fit anywhere, and most text never recurs. So the corpus is first cut into
segments that recurring text has in common:

1. Of the short strings in every window of ``length`` bytes one is the window's anchor, by hash. Neighbouring windows with one anchor form a segment.
   Equal text has equal anchors, so segments are compared by hash: an equal one later in the corpus goes whole.
2. Different segments with one anchor may still share windows, where a copied passage begins or ends. Only their text is
   fetched, and their windows are sorted as above.
3. The spans found are merged per document and cut out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from repolens.session import materialize

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BLOCK = 1 << 19  # windows worked on at a time
_LOW = np.uint64((1 << 20) - 1)
_PLACE_BITS, _COUNT_BITS = 31, 7
_KEYS = (1 << 24) - 1  # hashes that tell texts with one document id apart: the top bits of a place
_NO_ID = -(1 << 63)  # stands for a missing document id, before all others

SEGMENTS = "anchor long, text long, doc long, place long, route long"
CUTS = "doc long, place long, anchor long"


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


_BYTES = _mixed((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(_BASE))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


class Segmenter:
    """Cuts texts into segments: runs of windows with one anchor."""

    def __init__(self, length: int, gram: int):
        if not gram < length <= gram + (1 << _COUNT_BITS) - 1:
            raise ValueError("a window must hold between 2 and 127 anchors")
        self.length, self.gram = length, gram
        self.up, self.down = (_powers(b, _BLOCK + length + 1) for b in (_BASE, _INVERSE))

    def __call__(self, data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Anchor hash, text hash, first window and number of windows of every segment, block by block."""
        for at in range(0, len(data) - self.length + 1, _BLOCK):
            anchor, text, first, count = self._block(np.frombuffer(data, np.uint8)[at : at + _BLOCK + self.length - 1])
            yield anchor, text, first + at, count

    def _block(self, data: np.ndarray) -> tuple[np.ndarray, ...]:
        n, gram = len(data), self.gram
        # Hash of data[a:b] = (sums[b] - sums[a]) * base**a, the same wherever the text lies.
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[data] * self.down[:n], dtype=np.uint64)])
        grams = _mixed((sums[gram:] - sums[:-gram]) * self.up[: n - gram + 1])
        least = (grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64)  # the leftmost of equal hashes
        width, span = self.length - gram + 1, 1
        while span * 2 <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < width:
            least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
        at = (least & _LOW).astype(np.int64)
        first = np.concatenate([[0], np.nonzero(at[1:] != at[:-1])[0] + 1])
        count = np.diff(np.concatenate([first, [len(at)]]))
        text = (sums[first + count - 1 + self.length] - sums[first]) * self.up[first]
        return grams[at[first]], _mixed(text + count.astype(np.uint64)), first, count


def _place(key: int, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    return (np.int64(key) << (_PLACE_BITS + _COUNT_BITS)) | (first.astype(np.int64) << _COUNT_BITS) | count


def _unplaced(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First window and number of windows of places."""
    return (place >> _COUNT_BITS) & ((1 << _PLACE_BITS) - 1), place & ((1 << _COUNT_BITS) - 1)


def _batch(schema: str, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], [part.split()[0] for part in schema.split(", ")])


def _cut_up(length: int, gram: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut, held, size = Segmenter(length, gram), [], 0
        for batch in batches:
            for doc, key, data in zip(*(batch.column(i) for i in range(3))):
                for anchor, text, first, count in cut(data.as_py()):
                    held.append((anchor, text, np.full(len(first), doc.as_py()), _place(key.as_py(), first, count)))
                    size += len(first)
                if size > 100_000:
                    yield _joined(held)
                    held, size = [], 0
        if held:
            yield _joined(held)

    return run


def _joined(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Segments of some documents, each distinct one once; later copies get no anchor: they go in any case.

    So a segment that is everywhere sends one row per group of documents to the task of its anchor, and its
    copies travel by document.
    """
    anchor, text, doc, place = (np.concatenate(column) for column in zip(*held))
    order = np.lexsort((place, doc, text, anchor))
    anchor, text, doc, place = (column[order] for column in (anchor.view(np.int64), text.view(np.int64), doc, place))
    new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])
    lead = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    copy = ~new & ((doc != doc[lead]) | (place != place[lead]))
    some = new | copy  # the rest are repeated rows
    route = np.where(copy, doc, anchor)
    return _batch(SEGMENTS, pa.array(anchor, mask=copy).filter(some), text[some], doc[some], place[some], route[some])


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk segments in order of anchor, text and position.

    Gives repeated segments (anchor NULL: cut them out) and the first of each of several different segments
    with one anchor (to be compared by their windows). Between batches only the first segment of the anchor
    and of the text are kept.
    """
    kept = [np.empty(0, np.int64)] * 4  # the anchor's first segment, then the text's
    told = False  # whether the anchor's first segment has been given out
    for batch in batches:
        if batch.column(0).null_count:
            copies = batch.filter(batch.column(0).is_null())
            yield _batch(CUTS, copies.column(2), copies.column(3), copies.column(0))
            batch = batch.filter(batch.column(0).is_valid())
        if not batch.num_rows:
            continue
        anchor, text, doc, place = (np.concatenate([k, batch.column(i).to_numpy()]) for i, k in enumerate(kept))
        old = len(kept[0])
        new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])
        new_text = new_anchor | np.concatenate([[True], text[1:] != text[:-1]])
        rows = np.arange(len(anchor))
        head, lead = (np.maximum.accumulate(np.where(new, rows, 0)) for new in (new_anchor, new_text))
        again = (rows >= old) & ~new_text & ((doc != doc[lead]) | (place != place[lead]))
        several = np.zeros(len(rows), bool)
        others = new_text & ~new_anchor
        several[others] = True
        several[head[others]] = True
        if told:
            several[0] = False
        several &= (rows >= old) | (rows == 0)
        last = len(rows) - 1
        told = bool(several[head[last]]) or (told and head[last] == 0)
        picked = np.nonzero(again | several)[0]
        if len(picked):
            yield _batch(CUTS, doc[picked], place[picked], pa.array(anchor[picked], mask=again[picked]))
        kept = [column[[head[last], lead[last]]] for column in (anchor, text, doc, place)]


def _fetch(length: int):
    """Text of the segments to compare, from documents joined with their places."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, data, places, anchors in zip(*(batch.column(i) for i in range(4))):
                data, place = data.as_py(), places.values.to_numpy()
                first, count = _unplaced(place)
                ends = first + count - 1 + length
                texts = pa.array([data[a:b] for a, b in zip(first.tolist(), ends.tolist())], pa.binary())
                yield _batch(PIECES, anchors.values, np.full(len(place), doc.as_py()), place, texts)

    return run


PIECES = "anchor long, doc long, place long, piece binary"


def _previous_factors(length: int):
    """Windows whose text also starts earlier, among segments in order of anchor and position."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.table({"anchor": pa.array([], pa.int64())})
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held.num_rows else table
            anchor = held.column("anchor").to_numpy()
            whole = int(np.searchsorted(anchor != anchor[-1], False)) if anchor[0] == anchor[-1] else int(
                np.nonzero(anchor != anchor[-1])[0][-1] + 1
            )
            if whole and held.num_rows > 2000:
                yield from repeats(held.slice(0, whole))
                held = held.slice(whole)
        if held.num_rows:
            yield from repeats(held)

    def repeats(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        doc, place = rows.column("doc").to_numpy(), rows.column("place").to_numpy()
        first, count = _unplaced(place)
        pieces = rows.column("piece").to_pylist()
        starts = np.cumsum([0, *map(len, pieces[:-1])])
        data = b"".join(pieces)
        suffixes = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))
        step = max(1, 200_000 // (1 << _COUNT_BITS))
        groups = rows.column("anchor").to_numpy()
        edges = np.concatenate([[0], np.nonzero(groups[1:] != groups[:-1])[0] + 1, [len(groups)]])
        at = 0
        while at < len(edges) - 1:  # whole anchors, about ``step`` segments at a time
            upto = max(at + 1, int(np.searchsorted(edges, edges[at] + step, "right")) - 1)
            some = np.arange(edges[at], edges[upto])
            at = upto
            owner = np.repeat(some, count[some])
            offset = np.arange(len(owner)) - np.repeat(np.cumsum(count[some]) - count[some], count[some])
            # Stable: windows of equal text stay in order of position, so all but the first have a previous factor.
            text = suffixes[starts[owner] + offset]
            order = np.argsort(text, kind="stable")
            same = text[order[1:]] == text[order[:-1]]
            found = np.sort(order[1:][same])
            if len(found):
                begin = first[owner[found]] + offset[found]
                # Join neighbouring windows of a segment into one run.
                new = np.concatenate([[True], (owner[found][1:] != owner[found][:-1]) | (np.diff(begin) != 1)])
                runs = np.nonzero(new)[0]
                size = np.diff(np.concatenate([runs, [len(found)]]))
                key = place[owner[found[runs]]] >> (_PLACE_BITS + _COUNT_BITS)
                where = (key << (_PLACE_BITS + _COUNT_BITS)) | (begin[runs] << _COUNT_BITS) | size
                yield _batch("doc long, place long", doc[owner[found[runs]]], where)

    return run


def merged_spans(places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal byte runs ``[start, end)`` that the windows at ``places`` cover."""
    first, count = _unplaced(np.sort(places))
    ends = np.maximum.accumulate(first + count - 1 + length)
    new = np.concatenate([[True], first[1:] > ends[:-1]]) if len(first) else np.zeros(0, bool)
    starts = first[new]
    return starts, ends[np.concatenate([np.nonzero(new)[0][1:] - 1, [len(ends) - 1]])] if len(first) else ends


def repeated_spans(docs: DataFrame, length: int = 100, gram: int = 32) -> DataFrame:
    """Windows of ``length`` bytes that also start earlier → ``(doc, text_key, places)``.

    One row per document with any; ``places`` packs runs of windows for :func:`merged_spans`. Earlier means a smaller
    ``doc_id``, or the same document and an earlier start. Documents without an id come first; different texts with one
    id are ordered by a hash; repeated rows are one document.
    """
    texts = _keyed(docs)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    segments = texts.where(F.octet_length("data") >= length).mapInArrow(_cut_up(length, gram), SEGMENTS)
    ordered = segments.repartition(parts, "route").sortWithinPartitions("anchor", "text", "doc", "place")
    cuts = materialize(ordered.mapInArrow(_compare, CUTS), "repeated-segments")

    key = F.shiftright("place", _PLACE_BITS + _COUNT_BITS)
    compared = cuts.where("anchor is not null").groupBy("doc", key.alias("text_key")).agg(
        F.collect_list(F.struct("place", "anchor")).alias("parts")
    )
    compared = compared.select("doc", "text_key", F.col("parts.place").alias("places"), F.col("parts.anchor").alias("anchors"))
    wanted = texts.join(compared, ["doc", "text_key"])
    pieces = wanted.select("doc", "data", "places", "anchors").mapInArrow(_fetch(length), PIECES)
    pieces = pieces.repartition(parts, "anchor").sortWithinPartitions("anchor", "doc", "place")
    windows = pieces.mapInArrow(_previous_factors(length), "doc long, place long")
    every = cuts.where("anchor is null").select("doc", "place").unionByName(windows)
    return every.groupBy("doc", key.alias("text_key")).agg(F.collect_list("place").alias("places"))


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc"), F.xxhash64(text).bitwiseAND(_KEYS).alias("text_key"), text.cast("binary").alias("data")
    )


KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, starts array<long>, ends array<long>"


def remove_repeated_text(docs: DataFrame, length: int = 100, gram: int = 32) -> DataFrame:
    """Cut out every byte covered by a string of ``length`` bytes that also starts earlier.

    Returns ``(doc_id, n_bytes, n_removed, n_spans, kept_sha256, starts, ends)``: the text's size in UTF-8, the
    removed bytes and their maximal runs ``[start, end)``, and the SHA-256 of what is left.
    Strings are judged on the input and never span documents. A NULL text counts as empty; see :func:`repeated_spans`
    for missing and repeated ids.
    """
    spans = repeated_spans(docs, length, gram)
    texts = _keyed(docs)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, data, places in zip(*(batch.column(i) for i in range(3))):
                doc, data = doc.as_py(), data.as_py()
                found = places.values.to_numpy() if places.is_valid else np.empty(0, np.int64)
                starts, ends = merged_spans(found, length)
                bounds = zip([0, *ends.tolist()], [*starts.tolist(), len(data)])
                kept = hashlib.sha256(b"".join([data[a:b] for a, b in bounds])).hexdigest()
                key = None if doc == _NO_ID else doc
                rows.append((key, len(data), int((ends - starts).sum()), len(starts), kept, starts.tolist(), ends.tolist()))
            names = [part.split()[0] for part in KEPT.split(", ")]
            kinds = [*[pa.int64()] * 4, pa.string(), *[pa.list_(pa.int64())] * 2]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names)

    joined = texts.join(spans, ["doc", "text_key"], "left").select("doc", "data", "places")
    return joined.mapInArrow(cut, KEPT)
