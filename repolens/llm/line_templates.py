"""Removal of lines whose template recurs across documents.

Lines are sorted into a tree of fixed depth: first by their number of words, then by their leading
words, in which numbers are masked. In a line with more numbers than other words the numbers are what it says,
so it is taken as it stands, and no number counts as part of a template. Lines of one leaf are compared word by
word. A line's words are ranked by how many documents of the leaf have them at their position. The upper half is fixed, with
every word as frequent as the last of it; the rest are variable fields. A field's values are rarer than the words around
it however many documents there are, so the result does not depend on the size of the corpus. The fixed words and their positions
are the line's template. A template found in enough documents is boilerplate: it stays in the first document that has
it and is dropped from the others. A long line is a passage that two documents do not share by chance: it
is dropped from the second document on, if it is repeated exactly, numbers included.

Everything is expressed in Spark's own functions. Counting uses hashes; the text of a line is only looked up
where its leaf recurs and has different lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from repolens.session import materialize

_NUMBER, _ANY = "[0-9]+", "#"


def _lines(docs: DataFrame, depth: int, passage_words: int) -> DataFrame:
    """Every line with a word of two letters or more: where it is, its leaf in the tree, a hash, and the line with numbers masked.

    ``passage`` is a hash of the line as it stands if it has more than ``passage_words`` words, otherwise NULL.
    """
    rows = docs.where("doc_id is not null").select(
        "doc_id", F.xxhash64("text").alias("text_key"),
        F.posexplode(F.split("text", "\n")).alias("line_no", "raw"),
    )
    blanks = F.length("raw") - F.length(F.replace("raw", F.lit(" "), F.lit("")))
    long = F.when(blanks >= passage_words, F.size(F.filter(F.split("raw", " "), lambda w: w != "")) > passage_words)
    masked = F.regexp_replace("raw", _NUMBER, _ANY)
    numbers = F.size(F.filter(F.split("masked", " "), lambda w: w.contains(_ANY)))
    rows = rows.where((blanks > 1) | F.col("raw").rlike(r"\p{L}{2}")).select(
        "doc_id", "text_key", "line_no", "raw", blanks.alias("blanks"), masked.alias("masked"), F.when(long, F.xxhash64("raw")).alias("passage")
    )
    line = F.when((F.col("masked") != F.col("raw")) & (numbers * 2 > F.col("blanks") + 1), F.col("raw")).otherwise(F.col("masked"))
    rows = rows.select("doc_id", "text_key", "line_no", line.alias("line"), "passage")
    words = F.split("line", " ")
    leaf = F.transform(F.array(words), lambda w: F.xxhash64(F.size(w), *(F.get(w, F.lit(i)) for i in range(depth))))[0]
    return rows.select("doc_id", "text_key", "line_no", "line", "passage", leaf.alias("leaf"), F.xxhash64("line").alias("form"))


def recurring_lines(
    docs: DataFrame, min_docs: int = 10, depth: int = 3, passage_words: int = 50
) -> DataFrame:
    """Lines to drop → ``(doc_id, text_key, line_no)``, ``text_key`` being ``xxhash64(text)``.

    A template recurs if at least ``min_docs`` documents have it and at least half of its words
    are fixed. A line of more than ``passage_words`` words recurs if two documents have it exactly.
    Blank lines and short ones without a word, such as brackets and rules, are never dropped.
    """
    lines = _lines(docs, depth, passage_words)
    places = materialize(lines.drop("line"), "line-places")
    # One row per distinct line from here on: a line that is everywhere weighs no more than another.
    forms = places.select("leaf", "form", "doc_id").distinct().groupBy("leaf", "form")
    forms = materialize(forms.agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first")), "line-forms")
    known = forms.where(F.col("n") >= min_docs).select("form", "first")

    # Different lines in leaves that recur: find their variable fields. Lines that recur themselves support their template too.
    leaves = forms.groupBy("leaf").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("forms"))
    leaves = leaves.where((F.col("total") >= min_docs) & (F.col("forms") > 1)).select("leaf")
    varied = forms.join(leaves, "leaf").select("form", "n", F.col("first").alias("doc_id"))
    spelt = lines.select("doc_id", "form", "leaf", "line").join(varied, ["doc_id", "form"])
    spelt = spelt.groupBy("form", "leaf", "n", "doc_id").agg(F.any_value("line").alias("line"))
    spelt = spelt.withColumn("words", F.split("line", " "))
    words = materialize(
        spelt.select("form", "leaf", "n", "doc_id", F.size("words").alias("size"), F.posexplode("words").alias("at", "word")),
        "line-words",
    )
    # A word of fewer documents cannot belong to a template that recurs.
    common = words.groupBy("leaf", "at", "word").agg(F.sum("n").alias("docs")).where(F.col("docs") >= min_docs)
    shared = words.join(common.where(~F.col("word").contains(_ANY) & ~F.col("word").rlike(_NUMBER)), ["leaf", "at", "word"])
    templates = shared.groupBy("form", "leaf", "n", "doc_id", "size").agg(
        F.sort_array(F.collect_list(F.struct("docs", "at", "word")), asc=False).alias("ranked")
    )
    half = F.ceil(F.col("size") / 2).cast("int")
    templates = templates.where(F.size("ranked") >= half).withColumn("least", F.get("ranked", half - 1)["docs"])
    fixed = F.transform(F.filter("ranked", lambda w: w["docs"] >= F.col("least")), lambda w: F.struct(w["at"], w["word"]))
    templates = templates.select("form", "n", F.xxhash64("leaf", F.sort_array(fixed)).alias("template"))
    often = templates.groupBy("template").agg(F.sum("n").alias("docs")).where(F.col("docs") >= min_docs).select("template")
    templates = materialize(templates.join(often, "template").select("form", "template"), "line-templates")
    # A document with several lines of one template counts once.
    total = places.select("form", "doc_id").join(templates, "form").select("template", "doc_id").distinct().groupBy("template")
    total = total.agg(F.count(F.lit(1)).alias("docs"), F.min("doc_id").alias("first")).where(F.col("docs") >= min_docs)
    known = known.unionByName(templates.join(total, "template").select("form", "first"))

    dropped = places.join(known.groupBy("form").agg(F.min("first").alias("first")), "form").where("doc_id != first")
    passages = places.where("passage is not null").groupBy("passage").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    repeated = places.join(passages.where("first != last"), "passage").where("doc_id != first")
    where = ["doc_id", "text_key", "line_no"]
    return dropped.select(where).unionByName(repeated.select(where)).distinct()


def drop_recurring_lines(
    docs: DataFrame, min_docs: int = 10, depth: int = 3, passage_words: int = 50
) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``; all rows and other columns stay as they were.

    See :func:`recurring_lines` for what recurs. A document may end up with an empty text. NULL texts
    and rows without an id are left alone; repeated rows are treated alike.
    """
    lost = recurring_lines(docs, min_docs, depth, passage_words)
    lost = lost.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.collect_set("line_no").alias("_lost")
    )
    joined = docs.join(lost, (docs["doc_id"] == lost["_id"]) & (F.xxhash64(docs["text"]) == lost["_key"]), "left")
    left = lambda lines: F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_lost")
    rebuilt = F.transform(
        F.array(F.split(docs["text"], "\n")),
        lambda lines: F.array_join(F.transform(left(lines), lambda i: F.get(lines, i)), "\n"),
    )[0]
    text = F.when(F.col("_lost").isNull(), docs["text"]).otherwise(rebuilt)
    return joined.select(*(text.alias(c) if c == "text" else docs[c] for c in docs.columns))
