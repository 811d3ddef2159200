"""Document quality by co-training two classifiers on separate views.

One classifier sees only the text's content (hashed words and marks, and how
varied they are), the other only what is known of the document as a page: its
source, language, length and layout. Both start from the labelled documents.
Each round, either labels the unlabelled documents it is sure of for the other
to learn from. Labelled documents kept aside calibrate both, and the calibrated
views are combined, taking them as independent given the quality.

Every unlabelled document is looked at in each round; the classifiers are fitted
on a bounded sample of those that got a label.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, HashingTF, Normalizer, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linesift.llm.tables import broadcast_if_small
from linesift.session import checkpoint_root

#: At most about so many labelled documents, and as many that a view is sure of, are used for fitting.
FIT_ROWS = 10_000
ROUNDS = 2
#: A pseudo-label needs this probability.
SURE = 0.98
#: Documents of a lower quality are rejected.
THRESHOLD = 0.5

_VIEWS = ("text", "page")
_FIT_PARTITIONS = 6  # enough for a sample of bounded size


class CoTrained(NamedTuple):
    """Feature steps, a classifier per view, their calibrations (slope, intercept) and the prior log odds."""

    features: PipelineModel
    models: dict[str, LogisticRegressionModel]
    calibrations: dict[str, tuple[float, float]]
    prior: float


def _described(docs: DataFrame) -> DataFrame:
    """The whole row as ``row``, and what the views are made of; missing values become neutral ones."""
    text = F.coalesce("text", F.lit(""))
    lines = F.size(F.split(text, "\n"))
    return docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col("doc_id").alias("id"),
        text.alias("content"),
        F.coalesce("source", F.lit("")).alias("source"),
        F.coalesce("lang", F.lit("")).alias("lang"),
        F.log1p(F.length(text)).alias("chars"),
        F.log1p(lines).alias("lines"),
        F.log1p(F.length(text) / lines).alias("line_chars"),
    )


def _feature_steps() -> Pipeline:
    """Words, numbers and runs of marks, as written, for the text view; hashed page columns for the other."""
    word = r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+"
    page = ["source", "lang", "chars", "lines", "line_chars"]
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="content", outputCol="tokens", gaps=False, toLowercase=False, pattern=word),
            HashingTF(inputCol="tokens", outputCol="counts", numFeatures=1 << 12),
            Normalizer(inputCol="counts", outputCol="terms"),
            FeatureHasher(inputCols=page, outputCol="page_view", numFeatures=1 << 10),
        ]
    )


def _with_views(described: DataFrame, features: PipelineModel) -> DataFrame:
    """Add the vectors ``text_view`` and ``page_view``."""
    tokens = F.greatest(F.size("tokens"), F.lit(1))
    hashed = features.transform(described).withColumns(
        {
            "distinct": F.size(F.array_distinct("tokens")) / tokens,
            "capitals": F.regexp_count("content", F.lit(r"\p{Lu}")) / F.greatest(F.length("content"), F.lit(1)),
        }
    )
    return VectorAssembler(inputCols=["terms", "distinct", "capitals"], outputCol="text_view").transform(hashed)


def _fit(table: DataFrame, view: str) -> LogisticRegressionModel:
    names = {f"{kind}Col": f"{view}_{kind}" for kind in ("rawPrediction", "probability", "prediction")}
    return LogisticRegression(featuresCol=f"{view}_view", labelCol="good", regParam=1e-4, maxIter=15, **names).fit(table)


def _margin(view: str) -> Column:
    """Log odds of good quality from the view's classifier."""
    return vector_to_array(F.col(f"{view}_rawPrediction"))[1]


def _calibrate(scored: DataFrame, view: str) -> tuple[float, float]:
    """Slope and intercept that turn margins into log odds that held-out labels bear out."""
    table = VectorAssembler(inputCols=["margin"], outputCol="seen").transform(scored.withColumn("margin", _margin(view)))
    model = LogisticRegression(featuresCol="seen", labelCol="good", regParam=1e-3, maxIter=15).fit(table.select("seen", "good"))
    return float(model.coefficients[0]), float(model.intercept)


def _share(part: float) -> Column:
    """A fixed pseudo-random share of all ids."""
    return F.pmod(F.xxhash64(F.lit("fit"), "id"), F.lit(1 << 20)) < math.ceil(part * (1 << 20))


def _surely_labelled(
    unlabelled: DataFrame, features: PipelineModel, models: dict[str, LogisticRegressionModel], wanted: int
) -> dict[str, DataFrame]:
    """For each view, about ``wanted`` of all the documents it is sure of (or all, if fewer), labelled ``good`` by it."""
    sure = {view: F.abs(_margin(view)) > math.log(SURE / (1 - SURE)) for view in _VIEWS}
    scored = _with_views(unlabelled, features)
    for view in _VIEWS:
        scored = models[view].transform(scored)
    counts = scored.agg(*[F.count_if(sure[view]).alias(view) for view in _VIEWS]).first()
    labelled = {}
    for view in _VIEWS:
        some = _with_views(unlabelled.where(_share(wanted / max(counts[view], 1))), features)
        found = models[view].transform(some).where(sure[view]).withColumn("good", (_margin(view) > 0).cast("double"))
        labelled[view] = found.select("id", "good", "text_view", "page_view").repartition(_FIT_PARTITIONS).checkpoint()
    return labelled


def fit_views(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS, rounds: int = ROUNDS) -> CoTrained | None:
    """Co-train both views on ``labels`` (``doc_id``, ``quality`` 0 or 1); None if they lack either class.

    Labels that are null or contradict each other are left out.
    """
    checkpoint_root(docs.sparkSession)
    known = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.min("quality").cast("double").alias("good"), F.max("quality").alias("most"))
        .where("good = most")
        .drop("most")
    )
    described = _described(docs).drop("row")
    features = _feature_steps().fit(described)
    columns = ["id", "good", "text_view", "page_view"]

    # A sample of bounded size.
    chosen = F.broadcast(known.where(_share(fit_rows / max(known.count(), 1))))
    labelled = _with_views(described.join(chosen, "id"), features).select(*columns)
    labelled = labelled.repartition(_FIT_PARTITIONS).checkpoint()
    unlabelled = described.join(broadcast_if_small(known.select("id")), "id", "left_anti")

    aside = F.pmod(F.xxhash64(F.lit("aside"), "id"), F.lit(4)) == 0
    train, held = labelled.where(~aside), labelled.where(aside)
    counts = {(r["aside"], r["good"]): r["count"] for r in labelled.groupBy(aside.alias("aside"), "good").count().collect()}
    if len(counts) < 4:
        return None

    taught = dict.fromkeys(_VIEWS, train)
    for _ in range(rounds):
        models = {view: _fit(taught[view], view) for view in _VIEWS}
        sure = _surely_labelled(unlabelled, features, models, fit_rows)
        taught = {other: train.union(sure[view].select(*columns)) for view, other in (_VIEWS, _VIEWS[::-1])}
    models = {view: _fit(taught[view], view) for view in _VIEWS}
    calibrations = {view: _calibrate(models[view].transform(held), view) for view in _VIEWS}
    return CoTrained(features, models, calibrations, math.log(counts[True, 1.0] / counts[True, 0.0]))


def with_quality(docs: DataFrame, views: CoTrained | None) -> DataFrame:
    """``row`` (the whole row of ``docs``) and its ``quality``, ``text_quality`` and ``page_quality`` from 0 to 1.

    Without fitted views all three are null. Null and empty texts are scored
    by what remains; repeated rows are scored alike.
    """
    described = _described(docs)
    if views is None:
        unknown = F.lit(None).cast("double")
        return described.select("row", *[unknown.alias(c) for c in ("quality", "text_quality", "page_quality")])
    scored = _with_views(described, views.features)
    odds = {}
    for view in _VIEWS:
        scored = views.models[view].transform(scored)
        slope, intercept = views.calibrations[view]
        odds[view] = _margin(view) * slope + intercept

    def chance(x: Column) -> Column:
        return 1 / (1 + F.exp(-x))

    return scored.select(
        "row",
        chance(odds["text"] + odds["page"] - views.prior).alias("quality"),
        chance(odds["text"]).alias("text_quality"),
        chance(odds["page"]).alias("page_quality"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id, quality, text_quality, page_quality, keep``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source", "lang")
    scored = with_quality(docs, fit_views(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    keep = F.coalesce(F.col("quality") >= THRESHOLD, F.lit(True))
    return scored.select("row.doc_id", "quality", "text_quality", "page_quality", keep.alias("keep"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those whose quality is below the threshold."""
    scored = with_quality(docs, fit_views(docs, labels))
    return scored.where(F.coalesce(F.col("quality") >= THRESHOLD, F.lit(True))).select("row.*")
