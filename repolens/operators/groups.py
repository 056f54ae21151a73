"""Operators over ordered lists stored as rows: one list per student.

A list is the student's rows ``(student_id, pos, grade)`` in ascending ``pos``
(unique per student). Reductions are grouped aggregates with map-side partial
aggregation. "First n" uses a ranked window filter, which Spark turns into a
per-task group limit before the shuffle. Operators that need a row's full
position (alternation, folds, zips, concatenation) number rows with a range
partitioned scan, so one very long list is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from repolens.functions.ordering import with_position

KEY = "student_id"


def _graded(grades: DataFrame) -> DataFrame:
    return grades.where(F.col("grade").isNotNull())


def group_first_n_above(grades: DataFrame, x: int = 2, n: int = 5) -> DataFrame:
    """Sum and truncated mean of the first ``n`` grades strictly above ``x``."""
    above = grades.where(F.col("grade") > x)
    rank = F.row_number().over(Window.partitionBy(KEY).orderBy("pos"))
    first = above.withColumn("_rank", rank).where(F.col("_rank") <= n)
    totals = first.groupBy(KEY).agg(F.sum("grade").alias("total"), F.count(F.lit(1)).alias("k"))
    students = grades.select(KEY).distinct()
    return students.join(totals, KEY, "left").select(
        KEY,
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
        F.expr("total div k").cast("bigint").alias("average"),
    )


def group_pass_count(grades: DataFrame, minimum: int = 4, mean_num: int = 23, mean_den: int = 4) -> DataFrame:
    """Number of students whose smallest grade is >= ``minimum`` and mean >= 23/4.

    The mean test is exact integer arithmetic: ``den * sum >= num * count``.
    """
    per_student = _graded(grades).groupBy(KEY).agg(
        F.min("grade").alias("lo"), F.sum("grade").alias("s"), F.count(F.lit(1)).alias("c")
    )
    passing = per_student.where((F.col("lo") >= minimum) & (F.col("s") * mean_den >= F.col("c") * mean_num))
    return passing.agg(F.count(F.lit(1)).alias("groups"))


def group_head_equals_rest(grades: DataFrame) -> DataFrame:
    """The smallest student whose first grade equals the sum of the others, with the list length."""
    per_student = _graded(grades).groupBy(KEY).agg(
        F.min_by("grade", "pos").alias("head"),
        F.sum("grade").alias("s"),
        F.count(F.lit(1)).alias("length"),
    )
    qualifying = per_student.where(F.col("head") * 2 == F.col("s"))
    return qualifying.orderBy(KEY).select(KEY, "length").limit(1)


def group_first_match(grades: DataFrame, divisor: int = 4) -> DataFrame:
    """First grade divisible by ``divisor`` per student, NULL if none."""
    hit = F.when(F.col("grade") % divisor == 0, F.col("pos"))
    return grades.groupBy(KEY).agg(F.min_by("grade", hit).alias("value"))


def group_first_n(grades: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of each list."""
    rank = F.row_number().over(Window.partitionBy(KEY).orderBy("pos"))
    return grades.withColumn("_rank", rank).where(F.col("_rank") <= n).select(KEY, "pos", "grade")


def group_last(grades: DataFrame) -> DataFrame:
    """The grade at each student's largest ``pos`` (NULL kept)."""
    return grades.groupBy(KEY).agg(F.max_by("grade", "pos").alias("grade"))


def group_alternate_matches(grades: DataFrame) -> DataFrame:
    """Even grades, then the 1st, 3rd, 5th... of them in list order."""
    even = grades.where(F.col("grade") % 2 == 0)
    numbered = with_position(even, [KEY], ["pos"], name="_k")
    return numbered.where(F.col("_k") % 2 == 0).select(KEY, "pos", "grade")


def group_totals(grades: DataFrame) -> DataFrame:
    """Sum of non-missing grades (0 if none) and the maximum (NULL if none)."""
    return grades.groupBy(KEY).agg(
        F.coalesce(F.sum("grade"), F.lit(0)).cast("bigint").alias("total"), F.max("grade").alias("maximum")
    )


def group_forall(grades: DataFrame, minimum: int = 4) -> DataFrame:
    """Whether every grade is at least ``minimum`` (a missing grade fails)."""
    passes = F.coalesce(F.col("grade") >= minimum, F.lit(False))
    return grades.groupBy(KEY).agg(F.bool_and(passes).alias("holds"))


def group_fold(grades: DataFrame, init: int = -8) -> DataFrame:
    """Left and right folds with subtraction over the non-missing grades.

    ``left = (((init - g1) - g2) ... - gk) = init - sum(g)`` and
    ``right = g1 - (g2 - (... - (gk - init))) = g1 - g2 + g3 ... + (-1)^k init``,
    so both are sums over the rows and need only each row's parity, not the
    whole list in one place.
    """
    numbered = with_position(_graded(grades), [KEY], ["pos"], name="_k")
    signed = F.when(F.col("_k") % 2 == 0, F.col("grade")).otherwise(-F.col("grade"))
    sums = numbered.groupBy(KEY).agg(
        F.sum("grade").alias("s"), F.sum(signed).alias("alt"), F.count(F.lit(1)).alias("k")
    )
    students = grades.select(KEY).distinct()
    joined = students.join(sums, KEY, "left")
    k = F.coalesce("k", F.lit(0))
    init_sign = F.when(k % 2 == 0, F.lit(init)).otherwise(F.lit(-init))
    return joined.select(
        KEY,
        (F.lit(init) - F.coalesce("s", F.lit(0))).cast("bigint").alias("left"),
        (F.coalesce("alt", F.lit(0)) + init_sign).cast("bigint").alias("right"),
    )


def group_zip(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of the k-th rows of two lists per student, up to the shorter list."""
    a = with_position(left, [KEY], ["pos"], name="_k").select(KEY, (F.col("_k") + 1).alias("n"), F.col("grade").alias("left_value"))
    b = with_position(right, [KEY], ["pos"], name="_k").select(KEY, (F.col("_k") + 1).alias("n"), F.col("grade").alias("right_value"))
    return a.join(b, [KEY, "n"]).select(KEY, "n", "left_value", "right_value")


def group_append(first: DataFrame, second: DataFrame) -> DataFrame:
    """The first list followed by the second, numbered 0.. per student."""
    a = with_position(first, [KEY], ["pos"], name="_k").select(KEY, "_k", "grade")
    lengths = first.groupBy(KEY).agg(F.count(F.lit(1)).alias("_len"))
    b = (
        with_position(second, [KEY], ["pos"], name="_k")
        .join(lengths, KEY, "left")
        .select(KEY, (F.col("_k") + F.coalesce("_len", F.lit(0))).alias("_k"), "grade")
    )
    return a.unionByName(b).select(KEY, F.col("_k").alias("pos"), "grade")


# DuckDB statements over views ``exam_grades`` and ``resit_grades``.
GROUP_FIRST_N_ABOVE_SQL = """
WITH r AS (SELECT student_id, grade, row_number() OVER (PARTITION BY student_id ORDER BY pos) AS rn
           FROM exam_grades WHERE grade > 2),
t AS (SELECT student_id, sum(grade) AS s, count(*) AS k FROM r WHERE rn <= 5 GROUP BY 1)
SELECT s.student_id, CAST(coalesce(t.s, 0) AS BIGINT) AS total, CAST(t.s // t.k AS BIGINT) AS average
FROM (SELECT DISTINCT student_id FROM exam_grades) s LEFT JOIN t USING (student_id)
"""

GROUP_PASS_COUNT_SQL = """
SELECT count(*) AS groups FROM (
  SELECT student_id FROM exam_grades WHERE grade IS NOT NULL GROUP BY 1
  HAVING min(grade) >= 4 AND 4 * sum(grade) >= 23 * count(*))
"""

GROUP_HEAD_EQUALS_REST_SQL = """
SELECT student_id, length FROM (
  SELECT student_id, arg_min(grade, pos) AS head, sum(grade) AS s, count(*) AS length
  FROM exam_grades WHERE grade IS NOT NULL GROUP BY 1)
WHERE 2 * head = s ORDER BY student_id LIMIT 1
"""

GROUP_FIRST_MATCH_SQL = """
SELECT student_id, arg_min(CASE WHEN grade % 4 = 0 THEN grade END,
                           CASE WHEN grade % 4 = 0 THEN pos END) AS value
FROM exam_grades GROUP BY 1
"""

GROUP_FIRST_N_SQL = """
SELECT student_id, pos, grade FROM (
  SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY pos) AS rn FROM exam_grades)
WHERE rn <= 10
"""

GROUP_LAST_SQL = "SELECT student_id, arg_max_null(grade, pos) AS grade FROM exam_grades GROUP BY 1"

GROUP_ALTERNATE_MATCHES_SQL = """
SELECT student_id, pos, grade FROM (
  SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY pos) AS rn
  FROM exam_grades WHERE grade % 2 = 0)
WHERE rn % 2 = 1
"""

GROUP_TOTALS_SQL = """
SELECT student_id, CAST(coalesce(sum(grade), 0) AS BIGINT) AS total, max(grade) AS maximum
FROM exam_grades GROUP BY 1
"""

GROUP_FORALL_SQL = "SELECT student_id, bool_and(coalesce(grade >= 4, false)) AS holds FROM exam_grades GROUP BY 1"

GROUP_FOLD_SQL = """
WITH g AS (SELECT student_id, list(grade ORDER BY pos) FILTER (WHERE grade IS NOT NULL) AS gs
           FROM exam_grades GROUP BY 1)
SELECT student_id,
       CAST(list_reduce(list_prepend(-8, coalesce(gs, [])), lambda acc, x: acc - x) AS BIGINT) AS "left",
       CAST(list_reduce(list_prepend(-8, list_reverse(coalesce(gs, []))), lambda acc, x: x - acc) AS BIGINT) AS "right"
FROM g
"""

GROUP_ZIP_SQL = """
WITH a AS (SELECT student_id, row_number() OVER (PARTITION BY student_id ORDER BY pos) AS n, grade FROM exam_grades),
     b AS (SELECT student_id, row_number() OVER (PARTITION BY student_id ORDER BY pos) AS n, grade FROM resit_grades)
SELECT a.student_id, CAST(a.n AS BIGINT) AS n, a.grade AS left_value, b.grade AS right_value
FROM a JOIN b USING (student_id, n)
"""

GROUP_APPEND_SQL = """
WITH a AS (SELECT student_id, row_number() OVER (PARTITION BY student_id ORDER BY pos) - 1 AS p, grade FROM exam_grades),
     c AS (SELECT student_id, count(*) AS len FROM exam_grades GROUP BY 1),
     b AS (SELECT student_id, row_number() OVER (PARTITION BY student_id ORDER BY pos) - 1 AS p, grade FROM resit_grades)
SELECT student_id, CAST(p AS BIGINT) AS pos, grade FROM a
UNION ALL
SELECT b.student_id, CAST(b.p + coalesce(c.len, 0) AS BIGINT) AS pos, b.grade
FROM b LEFT JOIN c USING (student_id)
"""
