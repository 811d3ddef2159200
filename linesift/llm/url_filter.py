"""URL filtering: publisher rules first, then a weighted vocabulary.

A rule names a host (and so all its subdomains) and a path prefix; the longest
fitting rule decides. URLs without a rule are judged by the terms they hold.
An Aho-Corasick automaton finds all vocabulary terms of a URL in one pass; a
term counts only where no letter or digit touches it, so ``sex`` does not
match ``essex``. Each distinct term adds its weight once, and a URL whose
weights reach the limit is blocked: one strict term does, or several soft ones.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping, Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STRICT, SOFT, LIMIT = 2, 1, 2
#: Terms of a vocabulary file; the automaton takes some hundred bytes for each.
MAX_TERMS = 1_000_000

#: Terms that mark a URL by themselves.
STRICT_TERMS = (
    "adult", "camgirl", "camgirls", "casino", "casinos", "escort", "escorts", "hentai", "milf", "nsfw", "porn",
    "porno", "pornography", "spam", "viagra", "warez", "xxx",
)
#: Terms that also occur in good URLs; two different ones mark a URL.
SOFT_TERMS = (
    "ad", "ads", "bet", "bets", "betting", "bonus", "cheap", "crack", "dating", "farm", "free", "gambling", "jackpot",
    "keygen", "loan", "loans", "nude", "payday", "pill", "pills", "poker", "promo", "sex", "sexy", "slots", "torrent",
    "track", "tracker", "tracking", "webcam", "win", "winner",
)
VOCABULARY: dict[str, int] = dict.fromkeys(SOFT_TERMS, SOFT) | dict.fromkeys(STRICT_TERMS, STRICT)

#: (host, path prefix, verdict) of the publishers with a standing decision.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end, as written; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def first_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """Struct ``rule, verdict`` of the longest rule that fits, else null. ``rules`` is a short configured list."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        chosen = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, chosen).otherwise(found)
    return found


def read_vocabulary(spark: SparkSession, path: str, max_terms: int = MAX_TERMS) -> dict[str, int]:
    """Terms with their weights from text files of ``term,weight`` lines, such as a published block list.

    Spaces around a term are dropped. A term without a weight is strict, and one
    given twice keeps its greatest weight. Empty lines and those that
    start with ``#`` are skipped; a weight that is no whole number fails. Every task holds the
    terms, so more than ``max_terms`` are refused.
    """
    line = F.trim("value")
    weight = F.when(line.contains(","), F.trim(F.substring_index(line, ",", -1)).cast("int")).otherwise(STRICT)
    term = F.lower(F.trim(F.when(line.contains(","), F.regexp_replace(line, r",[^,]*$", "")).otherwise(line)))
    lines = spark.read.text(path).where(~line.startswith("#") & (line != ""))
    terms = lines.select(term.alias("term"), weight.alias("weight")).where("term != ''").groupBy("term").agg(F.max("weight"))
    found = dict(map(tuple, terms.limit(max_terms + 1).collect()))
    if len(found) > max_terms:
        raise ValueError(f"{path} holds more than {max_terms} terms")
    return found


def build_automaton(vocabulary: Mapping[str, int]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term, weight in vocabulary.items():
        automaton.add_word(term.lower(), (term.lower(), weight))
    automaton.make_automaton()
    return automaton


def terms_in(automaton: ahocorasick.Automaton, url: str) -> dict[str, int]:
    """Distinct terms of ``url`` that stand between non-alphanumeric characters, with their weights."""
    url = url.lower()
    found = {}
    for end, (term, weight) in automaton.iter(url):
        start = end + 1 - len(term)
        if not (url[start - 1 : start].isalnum() or url[end + 1 : end + 2].isalnum()):
            found[term] = weight
    return found


def vocabulary_terms(url: Column, vocabulary: Mapping[str, int] = VOCABULARY) -> Column:
    """Struct ``weight, terms``: the summed weight of the distinct terms in ``url`` and the terms, sorted."""
    words = dict(vocabulary)

    @F.pandas_udf("weight int, terms array<string>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = build_automaton(words) if words else None  # once per task
        for urls in batches:
            found = [terms_in(automaton, url) if automaton else {} for url in urls]
            yield pd.DataFrame({"weight": [sum(x.values()) for x in found], "terms": [sorted(x) for x in found]})

    return scan(F.coalesce(url, F.lit("")))


def judge_urls(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    rules: Sequence[tuple[str, str, str]] = RULES,
    vocabulary: Mapping[str, int] = VOCABULARY,
    limit: int = LIMIT,
) -> DataFrame:
    """One row per page: id, ``host, path, rule, verdict, terms``.

    Null URLs and URLs without ``://`` have an empty host and path, so no rule
    fits; a null URL holds no terms and is allowed. Repeated rows give equal
    rows. Only the id and URL columns are read.
    """
    urls = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    judged = urls.select(
        "id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        vocabulary_terms(F.col("url"), vocabulary).alias("found"),
    ).withColumn("decided", first_rule(F.col("host"), F.col("path"), rules))
    by_terms = F.when(F.col("found.weight") >= limit, "block").otherwise("allow")
    return judged.select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("decided.rule").alias("rule"),
        F.coalesce("decided.verdict", by_terms).alias("verdict"),
        F.col("found.terms").alias("terms"),
    )


def page_verdicts(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Verdict on the URL of every page, by the terms of a vocabulary file or else by the built-in ones."""
    vocabulary = read_vocabulary(spark, vocabulary_path) if vocabulary_path else VOCABULARY
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), vocabulary=vocabulary)
