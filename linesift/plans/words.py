"""Token counts over free text.

Lines are split on the single space U+0020 with trailing empty tokens
dropped: an empty line is one empty token, a line of spaces has none, and a
double space yields an empty token. Tabs, case and Unicode form are kept.
Counting aggregates partially per task, so Zipf-heavy words are combined
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesift.functions.splitting import split_fields
from linesift.operators.ranking import top_k
from linesift.session import fresh_folder
from linesift.sources.files import write_text
from linesift.sources.tables import id_columns, read_lines, read_table


def tokens(lines: DataFrame) -> DataFrame:
    """``line_id, pos, token``: one row per token occurrence, ``pos`` 0-based within the line."""
    return lines.select(*id_columns(lines), F.posexplode(split_fields(F.col("value"), " ")).alias("pos", "token"))


def count_tokens(lines: DataFrame) -> DataFrame:
    """``token, counts`` over all lines."""
    words = lines.select(F.explode(split_fields(F.col("value"), " ")).alias("token"))
    return words.groupBy("token").agg(F.count(F.lit(1)).alias("counts"))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_lines").select("line_id", "value")


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of every line with its position."""
    return tokens(_lines(spark, data_dir)).select("line_id", F.col("pos").cast("int").alias("pos"), "token")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every token, the empty token included."""
    return count_tokens(_lines(spark, data_dir))


def word_count_top_k(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens."""
    return top_k(count_tokens(_lines(spark, data_dir)), [F.desc("counts"), F.asc("token")], k)


def format_counts(counts: DataFrame) -> DataFrame:
    """``(token,count)`` text lines."""
    return counts.select(F.format_string("(%s,%d)", F.col("token"), F.col("counts")).alias("value"))


def export_word_counts(spark: SparkSession, lines_path: str, out_path: str) -> DataFrame:
    """Count tokens of the lines at ``lines_path`` and save ``(token,count)`` lines to a new folder.

    Fails if ``out_path`` exists. Returns the lines as written, read back.
    """
    write_text(format_counts(count_tokens(read_lines(spark, lines_path).select("value"))), out_path)
    return spark.read.text(out_path)


def word_count_text_export(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Token counts of ``data_dir``'s text saved as ``(token,count)`` lines in a new folder.

    Without ``out_path`` the folder is a new one under the session's checkpoint folder.
    """
    target = out_path or fresh_folder(spark, "word-counts")
    return export_word_counts(spark, f"{data_dir.rstrip('/')}/word_lines.parquet", target)


def word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two words that follow each other in a line: ``word, next_word, counts, lift``.

    Spaces around words do not matter here. ``lift`` compares ``counts`` with what
    chance would give, if words stood in any order.
    """
    found = F.filter(F.split("value", " "), lambda w: w != "")
    sides = F.arrays_zip(F.slice(found, 1, F.greatest(F.size(found) - 1, F.lit(0))).alias("word"), F.slice(found, 2, F.size(found)).alias("next_word"))
    pairs = _lines(spark, data_dir).select(F.explode(sides).alias("pair")).select("pair.*")
    counts = pairs.groupBy("word", "next_word").agg(F.count(F.lit(1)).alias("counts"))
    firsts = counts.groupBy("word").agg(F.sum("counts").cast("double").alias("f"))
    seconds = counts.groupBy("next_word").agg(F.sum("counts").cast("double").alias("s"))
    every = counts.agg(F.sum("counts").cast("double")).scalar()
    lift = F.col("counts") * every / (F.col("f") * F.col("s"))
    return counts.join(firsts, "word").join(seconds, "next_word").select("word", "next_word", "counts", lift.alias("lift"))


WORD_PAIRS_SQL = """
WITH t AS (SELECT list_filter(string_split(value, ' '), lambda w: w <> '') AS w FROM word_lines),
     p AS (SELECT unnest(w[:-2]) AS word, unnest(w[2:]) AS next_word FROM t WHERE len(w) > 1),
     c AS (SELECT word, next_word, count(*)::BIGINT AS counts FROM p GROUP BY ALL)
SELECT word, next_word, counts, counts::DOUBLE * sum(counts) OVER ()::DOUBLE
       / (sum(counts) OVER (PARTITION BY word)::DOUBLE * sum(counts) OVER (PARTITION BY next_word)::DOUBLE) AS lift
FROM c
"""

WORD_SPLIT_SQL = """
CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
     ELSE string_split(rtrim(value, ' '), ' ') END
"""

TOKENIZE_WORDS_SQL = f"""
SELECT line_id, (generate_subscripts(t, 1) - 1)::INTEGER AS pos, unnest(t) AS token
FROM (SELECT line_id, {WORD_SPLIT_SQL} AS t FROM word_lines)
"""

WORD_COUNT_SQL = f"""
SELECT token, count(*)::BIGINT AS counts FROM (SELECT unnest({WORD_SPLIT_SQL}) AS token FROM word_lines) GROUP BY token
"""

WORD_COUNT_TOP_K_SQL = f"""
SELECT * FROM (SELECT token, counts, row_number() OVER (ORDER BY counts DESC, token)::INTEGER AS rank
               FROM ({WORD_COUNT_SQL})) WHERE rank <= 20
"""

WORD_COUNT_TEXT_EXPORT_SQL = f"SELECT '(' || token || ',' || counts::VARCHAR || ')' AS value FROM ({WORD_COUNT_SQL})"
