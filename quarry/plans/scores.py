"""Course score-sheet jobs: grades, distributions, pass flags, recent and repeated submissions."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

# Letter grades with their lowest score, best first; anything lower is 'F'.
GRADE_BANDS = [("A", 90), ("B", 80), ("C", 70), ("D", 60)]
PASS_MARK = 50


def _scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "score_sheets")


def letter_grade(score: Column, bands: Sequence[tuple[str, int]] = GRADE_BANDS, lowest: str = "F") -> Column:
    """First band whose lower bound the score reaches; NULL score gives NULL."""
    expr = None
    for letter, bound in bands:
        expr = F.when(score >= bound, letter) if expr is None else expr.when(score >= bound, letter)
    return F.when(score.isNotNull(), expr.otherwise(lowest))


def grade_scores(spark: SparkSession, root: str, bands=GRADE_BANDS, pass_mark: int = PASS_MARK) -> DataFrame:
    """Every score row with its letter grade and pass flag."""
    s = F.col("score")
    return _scores(spark, root).select("student_id", "course", "term", "submitted_at", "score",
                                       letter_grade(s, bands).alias("grade"), (s >= pass_mark).alias("passed"))


GRADE_SCORES_SQL = """
SELECT student_id, course, term, submitted_at, score,
       CASE WHEN score IS NULL THEN NULL WHEN score >= 90 THEN 'A' WHEN score >= 80 THEN 'B'
            WHEN score >= 70 THEN 'C' WHEN score >= 60 THEN 'D' ELSE 'F' END AS grade,
       score >= 50 AS passed
FROM score_sheets
"""


def whole_score(value) -> int | None:
    """A user function's result as a whole score, halves rounded up; None stays None."""
    if value is None:
        return None
    if isinstance(value, bool) or not isinstance(value, (int, float, Decimal, np.number)) or not math.isfinite(value):
        raise TypeError(f"a curve must return a number, not {value!r}")
    return math.floor(Decimal(str(value)) + Decimal("0.5"))


def curve_scores(spark: SparkSession, root: str, curve: Callable[[int], float] = lambda s: min(s + 5, 100),
                 bands=GRADE_BANDS) -> DataFrame:
    """Every score after a user's own function, with the grades before and after.

    ``curve`` is plain Python and gets one score; missing scores don't reach it.
    It may return any number, which is rounded to a whole score. Anything else
    is an error. Scores travel in batches, and each distinct score of a batch is
    curved once.
    """
    def apply(scores: pd.Series) -> pd.Series:
        curved = {s: whole_score(curve(int(s))) for s in scores.dropna().unique()}
        return scores.map(curved).astype("Int32")
    curved = _scores(spark, root).withColumn("curved", F.pandas_udf(apply, "int")("score"))
    return curved.select("student_id", "course", "term", "submitted_at", "score", "curved",
                         letter_grade(F.col("score"), bands).alias("grade"),
                         letter_grade(F.col("curved"), bands).alias("curved_grade"))


def _grade_sql(score: str) -> str:
    return (f"CASE WHEN {score} >= 90 THEN 'A' WHEN {score} >= 80 THEN 'B' WHEN {score} >= 70 THEN 'C' "
            f"WHEN {score} >= 60 THEN 'D' WHEN {score} IS NOT NULL THEN 'F' END")


CURVE_SCORES_SQL = f"""
SELECT student_id, course, term, submitted_at, score, curved, {_grade_sql('score')} AS grade,
       {_grade_sql('curved')} AS curved_grade
FROM (SELECT *, CASE WHEN score IS NOT NULL THEN least(score + 5, 100) END::INT AS curved FROM score_sheets)
"""


def grade_distribution(spark: SparkSession, root: str, bands=GRADE_BANDS) -> DataFrame:
    """Count and share of each letter grade; every grade appears, even with count 0.

    One aggregate counts all grades at once; the counts are then unpivoted, so
    no grade list has to be joined in.
    """
    letters = [b[0] for b in bands] + ["F"]
    g = letter_grade(F.col("score"), bands)
    wide = _scores(spark, root).filter(F.col("score").isNotNull()).agg(
        F.count(F.lit(1)).alias("_total"), *[F.count_if(g == x).alias(x) for x in letters])
    long = wide.select("_total", F.inline(F.array(*[
        F.struct(F.lit(x).alias("grade"), F.col(x).alias("count")) for x in letters])))
    return long.select("grade", F.col("count").cast("long"),
                       F.try_divide(F.col("count").cast("double"), F.col("_total")).alias("share"))


def course_pass_flags(spark: SparkSession, root: str, pass_mark: int = PASS_MARK, full: int = 100) -> DataFrame:
    """Per course: scored, passed, everyone passed, anyone perfect, best and worst."""
    s = F.col("score")
    return _scores(spark, root).groupBy("course").agg(
        F.count(s).alias("scored"), F.count_if(s >= pass_mark).cast("long").alias("passed"),
        F.coalesce(F.bool_and(s >= pass_mark), F.lit(True)).alias("all_passed"),
        F.coalesce(F.bool_or(s == full), F.lit(False)).alias("any_perfect"),
        F.max(s).alias("best"), F.min(s).alias("worst"))


COURSE_PASS_FLAGS_SQL = """
SELECT course, count(score)::BIGINT AS scored, count(*) FILTER (WHERE score >= 50)::BIGINT AS passed,
       coalesce(bool_and(score >= 50), true) AS all_passed, coalesce(bool_or(score = 100), false) AS any_perfect,
       max(score) AS best, min(score) AS worst
FROM score_sheets GROUP BY course
"""


def latest_scores_per_student(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The ``n`` most recent submissions of every student (a per-task group limit, then a window)."""
    w = Window.partitionBy("student_id").orderBy(
        F.col("submitted_at").desc(), F.col("course").asc_nulls_last(), F.col("term").asc_nulls_last(),
        F.col("score").asc_nulls_last())
    return (_scores(spark, root).withColumn("recency", F.row_number().over(w)).filter(F.col("recency") <= n)
            .select("student_id", F.col("recency").cast("int"), "course", "term", "score", "submitted_at"))


LATEST_SCORES_PER_STUDENT_SQL = """
SELECT student_id, recency::INT AS recency, course, term, score, submitted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY submitted_at DESC, course ASC NULLS LAST,
                               term ASC NULLS LAST, score ASC NULLS LAST) AS recency FROM score_sheets)
WHERE recency <= 3
"""


def duplicate_score_keys(spark: SparkSession, root: str) -> DataFrame:
    """(student, course, term) keys on two or more rows, with distinct scores and submission span."""
    return (_scores(spark, root).groupBy("student_id", "course", "term").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("score").alias("distinct_scores"),
        F.min("submitted_at").alias("first_submitted"), F.max("submitted_at").alias("last_submitted"))
        .filter(F.col("rows") >= 2))


DUPLICATE_SCORE_KEYS_SQL = """
SELECT student_id, course, term, count(*)::BIGINT AS rows, count(DISTINCT score)::BIGINT AS distinct_scores,
       min(submitted_at) AS first_submitted, max(submitted_at) AS last_submitted
FROM score_sheets GROUP BY ALL HAVING count(*) >= 2
"""


def smoothed_score_fold(spark: SparkSession, root: str, alpha: float = 0.5, step=None) -> DataFrame:
    """Fold each student's scores in time order: acc = first, then acc = (1-alpha)*acc + alpha*x.

    Exponential smoothing is affine, so the fold has a closed form,
    acc = (1-a)^(n-1) * x1 + sum_{i>=2} a * (1-a)^(n-i) * x_i, computed with a
    position per row and one aggregate. A different ``step(acc, x)`` runs as a
    grouped pandas fold (``quarry.operators.udf.fold_groups``), where each
    student's scores must fit in memory.
    """
    rows = _scores(spark, root)
    counts = rows.groupBy("student_id").agg(F.count("score").alias("scores"))
    scores = rows.filter(F.col("score").isNotNull())
    order = [F.col("submitted_at"), F.col("course"), F.col("term"), F.col("score")]
    if step is not None:
        from quarry.operators.udf import fold_groups
        folded = fold_groups(scores, "student_id", ["submitted_at", "course", "term", "score"], "score", step,
                             "smoothed")
        return counts.join(folded, "student_id", "left").select("student_id", "scores", "smoothed")
    # Rows are numbered newest first (a streaming window); the count per student
    # comes from the aggregate above, not from a second window that would buffer
    # a student's rows.
    w = Window.partitionBy("student_id").orderBy(*[c.desc() for c in order])
    later = F.row_number().over(w) - 1           # number of scores after this one
    ranked = (scores.select("student_id", F.col("score").cast("double").alias("x"), later.alias("_later"))
              .join(counts.select("student_id", F.col("scores").alias("_n")), "student_id"))
    a = F.lit(alpha)
    weight = F.when(F.col("_later") == F.col("_n") - 1, F.pow(1 - a, F.col("_later"))).otherwise(
        a * F.pow(1 - a, F.col("_later")))
    folded = ranked.groupBy("student_id").agg(F.sum(weight * F.col("x")).alias("smoothed"))
    return counts.join(folded, "student_id", "left").select("student_id", "scores", "smoothed")


GRADE_DISTRIBUTION_SQL = """
WITH g AS (SELECT CASE WHEN score >= 90 THEN 'A' WHEN score >= 80 THEN 'B' WHEN score >= 70 THEN 'C'
                       WHEN score >= 60 THEN 'D' ELSE 'F' END AS grade FROM score_sheets WHERE score IS NOT NULL),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'F']) AS grade)
SELECT letters.grade, count(g.grade)::BIGINT AS count,
       count(g.grade) / (SELECT count(*) FROM g)::DOUBLE AS share
FROM letters LEFT JOIN g USING (grade) GROUP BY letters.grade
"""


def latest_score_per_key(spark: SparkSession, root: str) -> DataFrame:
    """One row per (student, course, term): the latest submission wins (ties: higher score).

    Resubmissions and exact repeats collapse to one row through a ``max_by``
    aggregate, so a student with many submissions is reduced map-side.
    """
    s = _scores(spark, root)
    latest = F.max_by(F.struct("score", "submitted_at"),
                      F.struct(F.col("submitted_at"), F.coalesce(F.col("score"), F.lit(-(2 ** 31)))))
    return (s.groupBy("student_id", "course", "term").agg(latest.alias("_l"), F.count(F.lit(1)).alias("submissions"))
            .select("student_id", "course", "term", F.col("_l.score").alias("score"),
                    F.col("_l.submitted_at").alias("submitted_at"), "submissions"))


LATEST_SCORE_PER_KEY_SQL = """
SELECT student_id, course, term, arg_max({'s': score, 't': submitted_at},
         (submitted_at, coalesce(score, -2147483648))).s AS score,
       max(submitted_at) AS submitted_at, count(*)::BIGINT AS submissions
FROM score_sheets GROUP BY ALL
"""


def course_term_averages(spark: SparkSession, root: str, low: int = 0, high: int = 100) -> DataFrame:
    """Per course and term, over the latest submission of each student: graded students, mean and pass rate.

    Scores outside ``low``..``high`` (entry errors) are left out of the statistics.
    """
    latest = latest_score_per_key(spark, root)
    valid = F.col("score").between(low, high)
    return latest.groupBy("course", "term").agg(
        F.count_if(valid).cast("long").alias("students"),
        F.avg(F.when(valid, F.col("score"))).alias("mean_score"),
        F.try_divide(F.count_if(valid & (F.col("score") >= PASS_MARK)).cast("double"),
                     F.count_if(valid).cast("double")).alias("pass_rate"))


COURSE_TERM_AVERAGES_SQL = f"""
WITH l AS ({LATEST_SCORE_PER_KEY_SQL})
SELECT course, term, count(*) FILTER (WHERE score BETWEEN 0 AND 100)::BIGINT AS students,
       avg(score) FILTER (WHERE score BETWEEN 0 AND 100) AS mean_score,
       (count(*) FILTER (WHERE score BETWEEN 0 AND 100 AND score >= 50))::DOUBLE
         / nullif(count(*) FILTER (WHERE score BETWEEN 0 AND 100), 0) AS pass_rate
FROM l GROUP BY ALL
"""
