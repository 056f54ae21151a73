"""Column expressions shared by the commit jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

# Log2 of the slots of distinct-count sketches. A sketch lists its first values, which
# counts them almost exactly in a few bytes each, and only grows to all slots for large
# counts, whose standard error is then about 0.8%.
SKETCH_LOG_SLOTS = 14

# A word is a maximal run of Unicode letters, digits and underscores.
WORD_CHARS = r"\p{L}\p{N}_"
WORD = f"[{WORD_CHARS}]+"


def url_segment(index: int, url: str | Column = "url") -> Column:
    """Segment ``index`` (zero-based) of the url split on "/", NULL if absent."""
    col = F.col(url) if isinstance(url, str) else url
    return F.get(F.split(col, "/"), index)


def owner(url: str | Column = "url") -> Column:
    """Repository owner: segment 4 of ``.../repos/<owner>/<name>/...``."""
    return url_segment(4, url)


def bare_name(url: str | Column = "url") -> Column:
    """Bare repository name, segment 5; forks with one name share it."""
    return url_segment(5, url)


def full_repo(url: str | Column = "url") -> Column:
    """``owner/name`` of the repository a commit record belongs to."""
    return F.concat(owner(url), F.lit("/"), bare_name(url))


def commit_time() -> Column:
    """Commit time is the committer's date."""
    return F.col("commit.committer.date")


def committer_name() -> Column:
    return F.col("commit.committer.name")


def author_name() -> Column:
    return F.col("commit.author.name")


def extension_or_unknown(filename: Column) -> Column:
    """Text after the last dot of the whole path; ``unknown`` without a name or a dot."""
    return F.when(filename.contains("."), F.substring_index(filename, ".", -1)).otherwise(F.lit("unknown"))


def extension_or_name(filename: Column) -> Column:
    """Text after the last dot of the whole path; a dotless name counts as itself."""
    return F.substring_index(filename, ".", -1)


def vertex_id(text: Column) -> Column:
    """64-bit vertex id of a name.

    MD5 of the UTF-8 text as hex without leading zeros, MD5 again, the 13th hex
    digit set to 3 (a version-3 UUID), and the first 16 hex digits read as a
    signed two's-complement long.
    """
    digest = F.md5(F.regexp_replace(F.md5(text), "^0+", ""))
    upper16 = F.concat(F.substring(digest, 1, 12), F.lit("3"), F.substring(digest, 14, 3))
    return F.conv(upper16, 16, -10).cast("bigint")


def utc_timestamp(value: dt.datetime) -> Column:
    """A timestamp literal; a naive ``datetime`` is read as UTC wall time."""
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.to_timestamp(F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")))


def day_label(ts: Column) -> Column:
    """Day of a timestamp as ``dd-MM-yyyy``."""
    return F.date_format(ts, "dd-MM-yyyy")


def distinct_estimate(value: Column) -> Column:
    """Aggregate: an estimate of the number of distinct non-NULL values.

    Values are hashed first, since sketches skip empty strings.
    """
    hashed = F.when(value.isNotNull(), F.xxhash64(value))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, SKETCH_LOG_SLOTS)).cast("double")
