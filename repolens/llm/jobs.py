"""Runnable corpus jobs of ``(spark, tables_dir)``.

Each reads the stored tables it needs from ``<tables_dir>/<name>.parquet`` and
applies one operator to all of their rows. Tokenizer files are looked up in the
folder that the environment variable ``TOKENIZER_DIR`` names, unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from repolens.llm import (
    decontamination, line_templates, overlap_join, piece_encoding, quality, repeated_text, simhash, token_files, toxicity, warc, whitening,
)
from repolens.llm.labels import in_fold
from repolens.session import scratch_path
from repolens.sources.tables import read_table

END_ID = 2  # the id that ends every document in the token files


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_digests(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents")
    return piece_encoding.encoding_digests(docs, model_path or _tokenizer("piece_bpe_32k.model"))


def token_file_index(
    spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None, folder: str | None = None
) -> DataFrame:
    """Write every document's token ids as seekable files and index what they hold.

    The files go to ``folder``, by default a new one below the shared checkpoint folder.
    """
    docs = read_table(spark, tables_dir, "documents")
    manifest = token_files.write_token_files(
        docs, tokenizer_path or _tokenizer("word_bpe_49k.json"), folder or scratch_path(spark, "tokens"), END_ID
    )
    return token_files.token_checksums(manifest)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document → ``(doc_id, held_out, score, predicted)``.

    Labels of a quarter of the documents, chosen by a checksum of their id, are held out
    of training. ``predicted`` is 1 from a score of 0.7.
    """
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = in_fold("doc_id", 4, 2)
    model = quality.train_quality(docs, labels.where(~held_out))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document and where it lies → ``(doc_id, held_out, score, predicted, offenses)``.

    Labels of a third of the documents, chosen by a checksum of their id, are held out
    of training. ``predicted`` is 1 from a score of 0.7.
    """
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = in_fold("doc_id", 3, 1)
    model = toxicity.train_toxicity(docs, labels.where(~held_out))
    scored = toxicity.score_toxicity(docs, model)
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted, "offenses")


def archived_pages(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Archive every page as WARC and index the archives by reading them back.

    Returns ``(page_id, payload_bytes, payload_digest, record_type, refers_to)``. The files
    go to ``folder``, by default a new one below the shared checkpoint folder.
    """
    pages = read_table(spark, tables_dir, "pages")
    manifest = warc.write_archives(pages, folder or scratch_path(spark, "archives"))
    return warc.read_archives(manifest, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and name its group of near-duplicates by its smallest id."""
    return simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"), words=3, max_bits=3)


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, without lines whose template recurs in ten or more and long lines repeated in two."""
    return line_templates.drop_recurring_lines(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, exactly or with other numbers and names."""
    docs, items = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    return decontamination.find_leaks(docs, items)


def text_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once text of 100 bytes and more that occurred earlier is cut out."""
    return repeated_text.remove_repeated_text(read_table(spark, tables_dir, "documents"), length=100)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share at least 80 % of their five-word n-grams."""
    return overlap_join.similar_documents(read_table(spark, tables_dir, "documents"), words=5, percent=80)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's coordinates along the four directions of largest variance, scaled to unit variance."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"), components=4)
