"""The flat form of a commit record.

A stored struct field ``a.b.c`` becomes column ``a_b_c`` (NULL when any
enclosing struct is NULL); field ``f`` of the ``parents`` or ``files`` elements
becomes array column ``parents_f`` / ``files_f`` in element order, with NULL
entries for NULL fields and an empty array for a missing list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from repolens.functions.columns import bare_name, owner


def _leaves(dtype: DataType, path: list[str]) -> list[tuple[list[str], DataType]]:
    if isinstance(dtype, StructType):
        out = []
        for field in dtype.fields:
            out.extend(_leaves(field.dataType, path + [field.name]))
        return out
    return [(path, dtype)]


def _array_field(array_col: str, field: str, element_type: DataType) -> Column:
    values = F.transform(F.col(array_col), lambda e: e[field])
    empty = F.array().cast(ArrayType(element_type))
    return F.coalesce(values, empty)


def flat_commit_columns(schema: StructType) -> list[Column]:
    """Columns of the flat record, in schema order, for a nested commit schema."""
    cols: list[Column] = []
    for field in schema.fields:
        dtype = field.dataType
        if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, StructType):
            for sub in dtype.elementType.fields:
                cols.append(_array_field(field.name, sub.name, sub.dataType).alias(f"{field.name}_{sub.name}"))
        elif isinstance(dtype, StructType):
            for path, _ in _leaves(dtype, [field.name]):
                cols.append(F.col(".".join(f"`{p}`" for p in path)).alias("_".join(path)))
        else:
            cols.append(F.col(f"`{field.name}`"))
    return cols


def flatten_commits(commits: DataFrame) -> DataFrame:
    """The flat form of every commit record."""
    return commits.select(*flat_commit_columns(commits.schema))


def with_repo_columns(flat: DataFrame) -> DataFrame:
    """Add ``owner``, ``name`` (url segments 4 and 5) and ``ts`` (commit time)."""
    return flat.withColumns(
        {"owner": owner(), "name": bare_name(), "ts": F.col("commit_committer_date")}
    )


def flat_commit_sql_columns(schema: StructType) -> list[str]:
    """The same flat columns as DuckDB expressions over a nested ``commits`` view (times in UTC)."""
    cols: list[str] = []
    for field in schema.fields:
        dtype = field.dataType
        if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, StructType):
            for sub in dtype.elementType.fields:
                cols.append(
                    f"list_transform(coalesce({field.name}, []), lambda e: e.{sub.name}) AS {field.name}_{sub.name}"
                )
        elif isinstance(dtype, StructType):
            for path, leaf in _leaves(dtype, [field.name]):
                expr = ".".join(f'"{p}"' for p in path)
                if leaf.typeName() == "timestamp":
                    expr = f"({expr} AT TIME ZONE 'UTC')"
                cols.append(f"{expr} AS {'_'.join(path)}")
        else:
            cols.append(field.name)
    return cols
