"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, max_chars: int) -> list[tuple[str, int]]:
    """At most ``max_rows`` whole labelled texts, half for either label, brought to the caller.

    Rows are taken in the order of a hash of their id, so the sample does not depend on
    how the tables are stored. Texts of over ``max_chars`` characters, NULL or blank
    texts and NULL labels are passed over, which bounds the sample at
    ``max_rows * max_chars`` characters. Labels are summed up per id first: a document
    labelled both ways is left out.
    """
    marks = labels.select("doc_id", F.col(label).alias("mark")).where("mark in (0, 1)")
    marks = marks.groupBy("doc_id").agg(F.min("mark").alias("mark"), F.max("mark").alias("most")).where("mark = most")
    texts = docs.select("doc_id", "text").where((F.length("text") <= max_chars) & (F.trim("text") != ""))
    order = F.xxhash64("doc_id")
    out = []
    for mark in (0, 1):
        picked = marks.where(F.col("mark") == mark).orderBy(order, "doc_id").limit(max_rows // 2)
        out += [(r["text"], mark) for r in texts.join(F.broadcast(picked), "doc_id").orderBy(order, "text").collect()]
    return out


def in_fold(doc_id: str, folds: int, fold: int) -> "F.Column":
    """Whether crc32 of the id as text leaves ``fold`` modulo ``folds``; false for a NULL id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))
