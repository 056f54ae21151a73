"""Document fingerprints by winnowing, as column expressions.

Every run of ``gram`` consecutive words is hashed, and of every ``window`` consecutive hashes
the smallest is kept, the rightmost of equal ones, with its position. Two texts that share a
run of at least ``window + gram - 1`` words therefore share a kept hash, wherever the run lies
in either. All work is done by Spark's own functions: no row leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

GRAM, WINDOW = 4, 6
_LOW = (1 << 28) - 1  # room for a position in the low bits of a hash
_WORD = r"\S{1,16}"  # longer runs, as in scripts without blanks, count as several words


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def fingerprint(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """Kept hashes of a text in order: an array of ``(position, hash)``.

    Case does not count. A text of fewer than ``gram`` words has one hash of all its
    words; a NULL text or one without words has none.
    """
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD), F.lit(0))
    hashed = F.transform(words, lambda word: F.xxhash64(word))

    def grams(words: Column) -> Column:
        last = F.greatest(F.size(words) - gram, F.lit(0))
        joined = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(gram))))
        return F.when(F.size(words) > 0, _bind(joined, kept)).otherwise(F.array())

    def kept(hashes: Column) -> Column:
        # The position runs down in the low bits, so the smallest value is the rightmost of equal hashes.
        ranked = F.transform(hashes, lambda h, i: h.bitwiseAND(~_LOW).bitwiseOR(F.lit(_LOW) - i))
        last = F.greatest(F.size(hashes) - window, F.lit(0))
        least = lambda ranks: F.transform(
            F.sequence(F.lit(0), last), lambda i: F.least(*(F.get(ranks, i + k) for k in range(window)))
        )
        positions = F.transform(F.array_distinct(_bind(ranked, least)), lambda r: (F.lit(_LOW) - r.bitwiseAND(_LOW)).cast("int"))
        return F.transform(positions, lambda p: F.struct(p.alias("position"), F.get(hashes, p).alias("hash")))

    return _bind(hashed, grams)


def likeness(one: Column, other: Column) -> Column:
    """Share of common hashes among all hashes of two fingerprints; 1 for two empty ones."""
    a, b = one["hash"], other["hash"]
    every = F.size(F.array_union(a, b))
    return F.when(every == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / every)


def as_text(marks: Column) -> Column:
    """A fingerprint's hashes in order, as hex digits with a blank between."""
    return F.array_join(F.transform(marks["hash"], lambda h: F.hex(h)), " ")
