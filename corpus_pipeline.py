"""From raw documents to token ids: a training corpus in five stages.

Each stage takes the session, the documents its predecessor kept and the folder of the stored tables, and
returns a DataFrame, which is written and read again as the next one's documents. All but the last return the columns of
``documents``:

1. ``quality``: documents that a compression classifier rates poor go.
2. ``boilerplate``: lines whose template recurs across documents go, except in the first.
3. ``near_duplicates``: one document of each group with almost equal SimHash fingerprints stays.
4. ``benchmark``: documents that contain a benchmark item go.
5. ``encode``: texts become SentencePiece ids, each with the bytes of the text that it stands for.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from repolens.llm import decontamination, line_templates, piece_encoding, quality, simhash
from repolens.session import ScratchTables
from repolens.sources.tables import read_table

LEAST_QUALITY = 0.5


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely poor than good."""
    model = quality.train_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return quality.keep_good(docs, model, LEAST_QUALITY)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take recurring lines out of the texts."""
    return line_templates.drop_recurring_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs, words=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts that are left → ``(doc_id, ids, starts, ends, n_tokens)``."""
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = piece_encoding.encode_documents(docs, model_path)
    return encoded.withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality", keep_good_documents),
    ("boilerplate", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("encode", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is written once and then deleted when read."""
    docs, tables = read_table(spark, sf_dir, "documents"), ScratchTables()
    for name, stage in STAGES:
        before, docs = docs, tables.save(stage(spark, docs, sf_dir), name)
        tables.drop(before)
    return docs
