"""A search index over books: where each word occurs and how characteristic it is of the book."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from repolens.functions.columns import WORD


def book_of(file_name: Column) -> Column:
    """The folder of a chapter file, or the whole name of a file outside any."""
    folder = F.substring(file_name, F.lit(1), F.length(file_name) - F.length(F.substring_index(file_name, "/", -1)) - 1)
    return F.when(file_name.contains("/"), folder).otherwise(file_name)


def book_search_index(chapters: DataFrame) -> DataFrame:
    """One row per word and book that contains it → ``(word, book, occurrences, first_file, score)``.

    ``first_file`` is the book's first file with the word. ``score`` is the number of occurrences times the
    logarithm of how many times more books there are than books with the word, 0 for a word found in
    all. Words are lower-cased runs of letters, digits and underscores.
    """
    books = chapters.select(book_of(F.col("file_name")).alias("book")).distinct().count()
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(WORD), 0)).alias("word")
    found = chapters.select("file_name", words).groupBy("word", book_of(F.col("file_name")).alias("book")).agg(
        F.count(F.lit(1)).alias("occurrences"), F.min("file_name").alias("first_file")
    )
    # A frequent word has a row per book, so its books are counted before the join and not in a window.
    spread = found.groupBy("word").agg(F.count(F.lit(1)).alias("books"))
    score = F.col("occurrences") * F.log(F.lit(float(books)) / F.col("books"))
    return found.join(spread, "word").select("word", "book", "occurrences", "first_file", score.alias("score"))


def write_search_index(index: DataFrame, out_path: str) -> None:
    """Write the index in order of words and falling score, so that a search for a word reads few row groups."""
    order = [F.col("word"), F.desc("score"), F.col("book")]
    index.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("errorifexists").parquet(out_path)


def search_books(index: DataFrame, words: list[str], k: int = 10) -> DataFrame:
    """The ``k`` books that fit the searched words best → ``(book, found, score)``; ``found`` counts the words they contain."""
    wanted = index.where(F.col("word").isin([word.lower() for word in words]))
    fits = wanted.groupBy("book").agg(F.count(F.lit(1)).alias("found"), F.sum("score").alias("score"))
    return fits.orderBy(F.desc("found"), F.desc("score"), "book").limit(k)


# A DuckDB statement of the same index over a view named ``chapters``.
BOOK_SEARCH_INDEX_SQL = r"""
WITH c AS (SELECT file_name, text, CASE WHEN contains(file_name, '/') THEN regexp_replace(file_name, '/[^/]*$', '') ELSE file_name END AS book
           FROM chapters),
w AS (SELECT book, file_name, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+')) AS word FROM c),
i AS (SELECT word, book, count(*) AS occurrences, min(file_name) AS first_file FROM w GROUP BY word, book)
SELECT word, book, occurrences, first_file,
       occurrences * ln((SELECT count(DISTINCT book) FROM c) / count(*) OVER (PARTITION BY word)) AS score
FROM i
"""
