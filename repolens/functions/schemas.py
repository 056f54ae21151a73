"""Fixed schemas of the commit and location records.

Declared as types rather than parsed from DDL, so they are available before
any session exists.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_S, _L, _B, _T = StringType(), LongType(), BooleanType(), TimestampType()

_PERSON = _struct(("name", _S), ("email", _S), ("date", _T))
_ACCOUNT = _struct(("id", _L), ("login", _S), ("avatar_url", _S), ("type", _S), ("site_admin", _B))
_FILE = _struct(
    ("sha", _S),
    ("filename", _S),
    ("status", _S),
    ("additions", _L),
    ("deletions", _L),
    ("changes", _L),
    ("blob_url", _S),
    ("raw_url", _S),
    ("contents_url", _S),
    ("patch", _S),
)

COMMIT_SCHEMA = _struct(
    ("_id", _S),
    ("node_id", _S),
    ("sha", _S),
    ("url", _S),
    (
        "commit",
        _struct(
            ("author", _PERSON),
            ("committer", _PERSON),
            ("message", _S),
            ("tree", _struct(("sha", _S))),
            ("comment_count", _L),
            ("verification", _struct(("verified", _B), ("reason", _S), ("signature", _S), ("payload", _S))),
        ),
    ),
    ("author", _ACCOUNT),
    ("committer", _ACCOUNT),
    ("parents", ArrayType(_struct(("sha", _S)), True)),
    ("stats", _struct(("total", _L), ("additions", _L), ("deletions", _L))),
    ("files", ArrayType(_FILE, True)),
)

GEO_SCHEMA = _struct(("sha", _S), ("createdAt", _T), ("continent", _S))


def commit_schema() -> StructType:
    return COMMIT_SCHEMA


def geo_schema() -> StructType:
    return GEO_SCHEMA
