"""Course-site visit log: who teaches what, and who is visited most.

A visit line is a URL ``<scheme>//<subject>.<domain>/<teacher>[...]``. Split
on ``/`` (trailing empty fields dropped), field 0 is the scheme (colon kept),
field 2 up to its first dot is the subject and field 3, exactly as written,
is the teacher. Lines with fewer than four fields are quarantined.

Counting jobs aggregate partially on the map side, so a hot teacher or
subject is combined before the shuffle; rankings of teachers and tokens use
the distributed ranking operators instead of single-partition windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linesift.functions.policy import keep_parsed
from linesift.functions.splitting import has_fields, nth_field, split_fields
from linesift.operators.ranking import top_k, top_n_per_group, with_global_rank
from linesift.sources.tables import id_columns, read_lines, read_table


def by_counts_then(key: str) -> list:
    """Most counted first, ties broken by ``key`` ascending (code point order)."""
    return [F.desc("counts"), F.asc(key)]


# Subjects of the fixed-list report, in the order given; N is the list's length.
LISTED_SUBJECTS = ("javaee", "php", "bigdata")


def parse_visits(lines: DataFrame, on_error: str = "skip", *keep: Column) -> DataFrame:
    """Parsed visits: ``line_id, scheme, subject, teacher`` and the columns ``keep``; short lines are skipped (or fail the job)."""
    v = F.col("value")
    return keep_parsed(lines, has_fields(v, "/", 4), on_error, "visit line").select(
        *id_columns(lines),
        nth_field(v, "/", 0).alias("scheme"),
        F.substring_index(nth_field(v, "/", 2), ".", 1).alias("subject"),
        nth_field(v, "/", 3).alias("teacher"),
        *keep,
    )


def malformed_visits(lines: DataFrame) -> DataFrame:
    """Lines with fewer than four fields (NULL lines included), as stored."""
    return lines.where(~F.coalesce(has_fields(F.col("value"), "/", 4), F.lit(False))).select(*id_columns(lines), "value")


def count_subject_teacher(visits: DataFrame) -> DataFrame:
    """``subject, teacher, counts`` over parsed visits."""
    return visits.groupBy("subject", "teacher").agg(F.count(F.lit(1)).alias("counts"))


def count_teacher(visits: DataFrame) -> DataFrame:
    """``teacher, counts`` over parsed visits, all subjects together."""
    return visits.groupBy("teacher").agg(F.count(F.lit(1)).alias("counts"))


def _visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_visits(read_table(spark, data_dir, "visit_lines").select("line_id", "value"))


def parse_visit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit lines as ``line_id, scheme, subject, teacher``."""
    return _visits(spark, data_dir)


def malformed_visit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visit lines that ``parse_visit_log`` skips."""
    return malformed_visits(read_table(spark, data_dir, "visit_lines").select("line_id", "value"))


def subject_teacher_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per (subject, teacher)."""
    return count_subject_teacher(_visits(spark, data_dir))


def one_subject_teacher_counts(spark: SparkSession, data_dir: str, subject: str = "bigdata") -> DataFrame:
    """Visits per teacher inside one subject, matched exactly.

    The subject filter sits below the aggregate, so only that subject's rows
    are shuffled.
    """
    visits = _visits(spark, data_dir).where(F.col("subject") == F.lit(subject))
    return count_teacher(visits)


def distinct_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every subject that occurs, once."""
    return _visits(spark, data_dir).select("subject").distinct()


def teacher_subject_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per teacher: number of distinct subjects and total visits.

    Counting per (teacher, subject) first keeps the distinct count an
    ordinary two-level aggregate.
    """
    pairs = count_subject_teacher(_visits(spark, data_dir))
    return pairs.groupBy("teacher").agg(
        F.count(F.lit(1)).alias("subjects"), F.sum("counts").cast("long").alias("counts")
    )


def top_teachers_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every teacher with total visits and its position, most visited first."""
    return with_global_rank(count_teacher(_visits(spark, data_dir)), by_counts_then("teacher"))


def top_teachers_k(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Only the ``k`` most visited teachers."""
    return top_k(count_teacher(_visits(spark, data_dir)), by_counts_then("teacher"), k)


def subject_top3_teachers(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most visited teachers of every subject, as flat rows."""
    counts = count_subject_teacher(_visits(spark, data_dir))
    return top_n_per_group(counts, ["subject"], by_counts_then("teacher"), n).select(
        "subject", "teacher", "counts", "rank"
    )


def subject_top3_teachers_listed(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most visited teachers of every subject, as one ordered list per subject.

    The list is built after the per-group limit, so it never holds more than ``n`` entries.
    """
    flat = subject_top3_teachers(spark, data_dir, n)
    ordered = F.sort_array(F.collect_list(F.struct("rank", "teacher", "counts")))
    return flat.groupBy("subject").agg(
        F.transform(ordered, lambda x: F.struct(x["teacher"].alias("teacher"), x["counts"].alias("counts"))).alias(
            "top"
        )
    )


def listed_subjects_top_teachers(
    spark: SparkSession, data_dir: str, subjects: tuple[str, ...] = LISTED_SUBJECTS
) -> DataFrame:
    """Top teachers of each listed subject, N being the number of listed subjects.

    The subject filter is pushed below the count, so other subjects never reach the shuffle.
    """
    visits = _visits(spark, data_dir).where(F.col("subject").isin(list(subjects)))
    return top_n_per_group(count_subject_teacher(visits), ["subject"], by_counts_then("teacher"), len(subjects)).select(
        "subject", "teacher", "counts", "rank"
    )


def subject_teacher_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every teacher of every subject with its position in the subject, no cut."""
    counts = count_subject_teacher(_visits(spark, data_dir))
    return with_global_rank(counts, by_counts_then("teacher"), group=["subject"]).select(
        "subject", "teacher", "counts", "rank"
    )


def text_log_top_teachers(spark: SparkSession, log_path: str, n: int = 3) -> DataFrame:
    """The ``n`` most visited teachers of every subject, from a folder of plain text logs, one URL per line."""
    counts = count_subject_teacher(parse_visits(read_lines(spark, log_path)))
    return top_n_per_group(counts, ["subject"], by_counts_then("teacher"), n).select(
        "subject", "teacher", "counts", "rank"
    )


def teacher_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's ranking of teachers within subjects, with their rank on the calendar day before and the change.

    Days are UTC dates of arrival. A positive change is a rise; both columns are
    NULL for teachers without visits on the day before.
    """
    lines = read_table(spark, data_dir, "visit_lines").select("line_id", "value", "received_at")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    visits = parse_visits(lines, "skip", day.alias("day"))
    counts = visits.groupBy("day", "subject", "teacher").agg(F.count(F.lit(1)).alias("counts"))
    ranked = with_global_rank(counts, by_counts_then("teacher"), group=["day", "subject"])
    days = Window.partitionBy("subject", "teacher").orderBy("day")
    follows = F.lag("day").over(days) == F.date_sub("day", 1)
    previous = F.when(follows, F.lag("rank").over(days))
    return ranked.select("day", "subject", "teacher", "counts", "rank", previous.alias("previous_rank")).withColumn(
        "change", F.col("previous_rank") - F.col("rank")
    )


def subject_teacher_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per (subject, teacher) and the teacher's share of the subject's visits.

    Subject totals are an aggregate joined back on the subject (small, so
    broadcast at runtime), not a window partitioned by subject, so a subject
    holding most of the visits is not sorted in one task.
    """
    counts = count_subject_teacher(_visits(spark, data_dir))
    totals = counts.groupBy(F.col("subject").alias("_subject")).agg(F.sum("counts").alias("_total"))
    joined = counts.join(totals, counts["subject"].eqNullSafe(totals["_subject"]), "inner")
    return joined.select("subject", "teacher", "counts", (F.col("counts") / F.col("_total")).alias("share"))


def subject_visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per subject counted in SQL over a view of the parsed log, with positions, most visited first.

    Nothing bounds the number of subjects, so positions come from the
    distributed ranking rather than a window over one partition.
    """
    _visits(spark, data_dir).createOrReplaceTempView("v_visits")
    counts = spark.sql("SELECT subject, count(*) AS counts FROM v_visits GROUP BY subject")
    return with_global_rank(counts, by_counts_then("subject"))


def url_tokens(lines: DataFrame) -> DataFrame:
    """Every ``/``-separated token of every line, parseable or not."""
    return lines.select(F.explode(split_fields(F.col("value"), "/")).alias("token"))


def url_token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every URL token with its position, most frequent first."""
    tokens = url_tokens(read_table(spark, data_dir, "visit_lines").select("value"))
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("counts"))
    return with_global_rank(counts, by_counts_then("token"))


def approx_heavy_teachers(spark: SparkSession, data_dir: str, share: float = 0.01, slack: float = 0.1) -> DataFrame:
    """Teachers holding at least ``share`` of all visits, found in bounded memory.

    Pass one keeps a bounded set of frequent-item counters per partition
    (``freqItems`` at a slightly lower support), which returns every teacher
    above that support plus a few false positives - at most about
    ``1 / support`` names. Pass two counts those candidates exactly together
    with the total, so the reported counts are exact and no per-teacher table
    of all teachers is ever built.
    """
    visits = _visits(spark, data_dir).select("teacher")
    support = share * (1.0 - slack)
    candidates = visits.freqItems(["teacher"], support=support).first()[0] or []
    candidate_list = [c for c in candidates if c is not None]
    tagged = visits.select(
        F.when(F.col("teacher").isin(candidate_list), F.col("teacher")).alias("teacher")
        if candidate_list
        else F.lit(None).cast("string").alias("teacher")
    )
    per = tagged.groupBy("teacher").agg(F.count(F.lit(1)).alias("est_counts"))
    # At most len(candidates) + 1 rows: the total is a window over a bounded table.
    total = F.sum("est_counts").over(Window.partitionBy())
    return (
        per.withColumn("_total", total)
        .where(F.col("teacher").isNotNull() & (F.col("est_counts") >= F.lit(share) * F.col("_total")))
        .select("teacher", "est_counts")
    )



# DuckDB SQL stating what the jobs above return, over views named
# like the tables. Splitting mirrors split_fields: trailing delimiters are
# trimmed, and a line made only of delimiters has no field.
VISITS_SQL = """
WITH split AS (
  SELECT line_id, value,
         CASE WHEN value <> '' AND rtrim(value, '/') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, '/'), '/') END AS f
  FROM visit_lines
)
SELECT line_id, f[1] AS scheme, split_part(f[3], '.', 1) AS subject, f[4] AS teacher
FROM split WHERE len(f) >= 4
"""

PARSE_VISIT_LOG_SQL = VISITS_SQL

MALFORMED_VISIT_LINES_SQL = """
SELECT line_id, value FROM visit_lines
WHERE value IS NULL
   OR len(CASE WHEN value <> '' AND rtrim(value, '/') = '' THEN []::VARCHAR[]
               ELSE string_split(rtrim(value, '/'), '/') END) < 4
"""

SUBJECT_TEACHER_COUNTS_SQL = f"""
SELECT subject, teacher, count(*)::BIGINT AS counts FROM ({VISITS_SQL}) GROUP BY subject, teacher
"""

ONE_SUBJECT_TEACHER_COUNTS_SQL = f"""
SELECT teacher, count(*)::BIGINT AS counts FROM ({VISITS_SQL}) WHERE subject = 'bigdata' GROUP BY teacher
"""

DISTINCT_SUBJECTS_SQL = f"SELECT DISTINCT subject FROM ({VISITS_SQL})"

TEACHER_SUBJECT_SPREAD_SQL = f"""
SELECT teacher, count(DISTINCT subject)::BIGINT AS subjects, count(*)::BIGINT AS counts
FROM ({VISITS_SQL}) GROUP BY teacher
"""

TEACHER_COUNTS_SQL = f"SELECT teacher, count(*)::BIGINT AS counts FROM ({VISITS_SQL}) GROUP BY teacher"

TOP_TEACHERS_OVERALL_SQL = f"""
SELECT teacher, counts, row_number() OVER (ORDER BY counts DESC, teacher)::INTEGER AS rank
FROM (SELECT teacher, count(*)::BIGINT AS counts FROM ({VISITS_SQL}) GROUP BY teacher)
"""

TOP_TEACHERS_K_SQL = f"SELECT * FROM ({TOP_TEACHERS_OVERALL_SQL}) WHERE rank <= 3"

SUBJECT_TEACHER_RANKING_SQL = f"""
SELECT subject, teacher, counts,
       row_number() OVER (PARTITION BY subject ORDER BY counts DESC, teacher)::INTEGER AS rank
FROM ({SUBJECT_TEACHER_COUNTS_SQL})
"""

SUBJECT_TOP3_TEACHERS_SQL = f"SELECT * FROM ({SUBJECT_TEACHER_RANKING_SQL}) WHERE rank <= 3"

TEACHER_RANK_CHANGES_SQL = f"""
WITH c AS (
  SELECT received_at::TIMESTAMP::DATE AS day, subject, teacher, count(*)::BIGINT AS counts
  FROM ({VISITS_SQL.replace("SELECT line_id", "SELECT received_at, line_id")}) GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY day, subject ORDER BY counts DESC, teacher)::INTEGER AS rank FROM c
)
SELECT r.*, p.rank AS previous_rank, p.rank - r.rank AS change
FROM r LEFT JOIN r p ON p.day + 1 = r.day AND p.subject = r.subject AND p.teacher = r.teacher
"""

SUBJECT_TOP3_TEACHERS_LISTED_SQL = f"""
SELECT subject, list({{'teacher': teacher, 'counts': counts}} ORDER BY rank) AS top
FROM ({SUBJECT_TOP3_TEACHERS_SQL}) GROUP BY subject
"""

LISTED_SUBJECTS_TOP_TEACHERS_SQL = f"""
SELECT * FROM ({SUBJECT_TEACHER_RANKING_SQL})
WHERE subject IN ('javaee', 'php', 'bigdata') AND rank <= 3
"""

SUBJECT_TEACHER_SHARE_SQL = f"""
SELECT subject, teacher, counts, counts::DOUBLE / sum(counts) OVER (PARTITION BY subject) AS share
FROM ({SUBJECT_TEACHER_COUNTS_SQL})
"""

SUBJECT_VISIT_COUNTS_SQL = f"""
SELECT subject, counts, row_number() OVER (ORDER BY counts DESC, subject)::INTEGER AS rank
FROM (SELECT subject, count(*)::BIGINT AS counts FROM ({VISITS_SQL}) GROUP BY subject)
"""

URL_TOKEN_COUNT_SQL = """
SELECT token, counts, row_number() OVER (ORDER BY counts DESC, token)::INTEGER AS rank
FROM (
  SELECT token, count(*)::BIGINT AS counts
  FROM (SELECT unnest(CASE WHEN value <> '' AND rtrim(value, '/') = '' THEN []::VARCHAR[]
                           ELSE string_split(rtrim(value, '/'), '/') END) AS token
        FROM visit_lines)
  GROUP BY token
)
"""
