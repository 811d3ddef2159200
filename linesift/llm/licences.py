"""Licence statements in documents, found line by line and across line ends.

A logistic regression over sparse counts of words and word pairs sorts every passage
into a licence family, into ``unknown`` (it speaks of a licence, but of none
of the families) or into ordinary text. The passages are each line by itself
and the surroundings of each line end within a paragraph, so that a notice
wrapped over any number of lines is also seen in one piece. It is trained on known wordings of
each family, whole, cut and set in the midst of ordinary text, and on ordinary
paragraphs of the corpus. Held-out examples calibrate its certainty; a family
that falls short of it becomes ``unknown``, and so does one whose known
wordings the passage does not actually contain, the words that tell the family
from its neighbours included.

Everything runs as DataFrame and ML column operations inside the JVM.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, NGram, Normalizer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linesift.session import checkpoint_root

#: Known wordings of each family, of which a passage must contain one nearly whole, and what is in brackets word by word:
#: that part tells the family from others.
WORDINGS: dict[str, tuple[str, ...]] = {
    "AGPL": (
        "This program is licensed under the [GNU Affero General Public License], version 3",
        "you can redistribute it and/or modify it under the terms of the [GNU Affero General Public License] as published by",
    ),
    "Apache-2.0": (
        "Licensed under the [Apache License, Version 2.0]",
        "This project is distributed under the [Apache 2.0 license]",
        "[You may not use this file except in compliance with the License]. You may obtain a copy of the License at",
    ),
    "BSD": (
        "Released under the [BSD License]",
        "Licensed under the 3-Clause [BSD License]",
        "Redistribution and use in source and binary forms, with or without [modification, are permitted]",
    ),
    "CC-BY": (
        "Licensed under [CC BY 4.0]",
        "This work is licensed under a Creative [Commons Attribution 4.0] International License",
    ),
    "CC-BY-NC": (
        "Licensed under [CC BY-NC 4.0]",
        "This work is licensed under a Creative [Commons Attribution-NonCommercial 4.0] International License",
    ),
    "CC-BY-NC-ND": (
        "Licensed under [CC BY-NC-ND 4.0]",
        "This work is licensed under a Creative [Commons Attribution-NonCommercial-NoDerivatives 4.0] International License",
    ),
    "CC-BY-NC-SA": (
        "Licensed under [CC BY-NC-SA 4.0]",
        "This work is licensed under a Creative [Commons Attribution-NonCommercial-ShareAlike 4.0] International License",
    ),
    "CC-BY-ND": (
        "Licensed under [CC BY-ND 4.0]",
        "This work is licensed under a Creative [Commons Attribution-NoDerivatives 4.0] International License",
    ),
    "CC-BY-SA": (
        "Licensed under [CC BY-SA 4.0]",
        "This work is licensed under a Creative [Commons Attribution-ShareAlike 4.0] International License",
        "Text is available under the Creative [Commons Attribution-ShareAlike License]",
    ),
    "EPL": (
        "Licensed under the [Eclipse Public License], version 2.0",
        "This program is made available under the terms of the [Eclipse Public License]",
    ),
    "GPL": (
        "This work is licensed under the [GNU General Public License], version 3",
        "Licensed under the [GNU General Public License], version 2",
        "you can redistribute it and/or modify it under the terms of the [GNU General Public License] as published by",
    ),
    "ISC": (
        "Released under the [ISC License]",
        "Permission to [use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted]",
    ),
    "LGPL": (
        "Licensed under the [GNU Lesser General Public License], version 3",
        "This library is distributed under the terms of the [GNU Lesser General Public License]",
        "you can redistribute it and/or modify it under the terms of the [GNU Lesser General Public License] as published by",
    ),
    "MIT": (
        "Released under the [MIT License]",
        "This software is licensed under the [MIT License]",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software",
    ),
    "MPL": (
        "Licensed under the [Mozilla Public License], version 2.0",
        "This Source Code Form is subject to the terms of the [Mozilla Public License]",
    ),
    "proprietary": (
        "[All rights reserved]",
        "No part of this publication [may be reproduced without] the prior written permission of the publisher",
    ),
    "public-domain": (
        "This work is dedicated to the [public domain]",
        "Released into the [public domain]",
        "The author [has waived all copyright] and related rights under CC0 1.0",
    ),
}
#: Short identifiers of the families in lines such as "SPDX-License-Identifier: MIT".
IDENTIFIERS: dict[str, tuple[str, ...]] = {
    "AGPL": ("AGPL-3.0",),
    "Apache-2.0": ("Apache-2.0",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "CC-BY": ("CC-BY-3.0", "CC-BY-4.0"),
    "CC-BY-NC": ("CC-BY-NC-4.0",),
    "CC-BY-NC-ND": ("CC-BY-NC-ND-4.0",),
    "CC-BY-NC-SA": ("CC-BY-NC-SA-4.0",),
    "CC-BY-ND": ("CC-BY-ND-4.0",),
    "CC-BY-SA": ("CC-BY-SA-3.0", "CC-BY-SA-4.0"),
    "EPL": ("EPL-1.0", "EPL-2.0"),
    "GPL": ("GPL-2.0", "GPL-3.0"),
    "ISC": ("ISC",),
    "LGPL": ("LGPL-2.1", "LGPL-3.0"),
    "MIT": ("MIT",),
    "MPL": ("MPL-2.0",),
    "public-domain": ("CC0-1.0", "Unlicense"),
}
_TAG = "SPDX-License-Identifier: "
#: Licence talk that belongs to no family.
OTHER_WORDINGS = (
    "Released under a custom license",
    "Licensed under the terms agreed with the vendor",
    "This work is licensed under the terms of the accompanying license file",
    "Use of this product is subject to the end user license agreement",
    "See the license for details about permitted use",
    "Distributed under the Example Software License, version 1.0",
    "The license of this software does not allow redistribution",
    "SPDX-License-Identifier: LicenseRef-Example",
)
#: Sentences that share words with licences without being any.
ORDINARY_WORDINGS = (
    "He lost his driving license last summer",
    "The restaurant applied for a liquor license",
    "We reserved a table for four and had the software updated",
    "The general public was free to copy the notice",
    "All students have equal rights at this school",
    "The work was published under a new title",
)
UNKNOWN, ORDINARY = "unknown", "none"
FAMILIES = (ORDINARY, UNKNOWN, *WORDINGS)
#: Paragraphs with these words are not taken as ordinary ones for fitting.
CUES = r"(?i)licen[cs]|copyright|rights reserved|public domain|redistribut"

#: About so many ordinary paragraphs are used for fitting.
FIT_PARAGRAPHS = 4000
#: Share of a wording's word pairs that a passage must contain to confirm its family.
CONTAINED = 0.8
#: Words on either side of a line end that are read together: the longest wording (21 words) with some words put in.
REACH = 32
#: The words that follow a line end, up to a line without words.
_FOLLOWING = (
    r"\n(?=([^\p{L}\p{N}\n]*+[\p{L}\p{N}]++"
    rf"(?:[^\p{{L}}\p{{N}}\n]*+(?:\n[^\p{{L}}\p{{N}}\n]*+)?[\p{{L}}\p{{N}}]++){{0,{REACH - 1}}})?)"
)


class LicenceModel(NamedTuple):
    """The classifier, and the slope and intercept of its calibration."""

    classifier: PipelineModel
    slope: float
    intercept: float


def _words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def _pairs(words: Column) -> Column:
    """Hashes of neighbouring words."""
    places = F.sequence(F.lit(0), F.greatest(F.size(words) - 2, F.lit(0)))
    return F.array_distinct(F.transform(places, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1))))


def ordinary_lines(docs: DataFrame, wanted: int) -> DataFrame:
    """Distinct ``words`` of about ``wanted`` lines without licence talk, from all over the texts."""
    split = docs.select("doc_id", F.split("text", "\n").alias("lines")).where("lines is not null")
    total = split.agg(F.sum(F.size("lines"))).first()[0] or 1
    some = F.pmod(F.xxhash64("doc_id", "line"), F.lit(1 << 40)) < math.ceil(wanted / total * (1 << 40))
    lines = split.select("doc_id", F.posexplode("lines").alias("line", "text")).where(some)
    plain = F.rlike("text", F.lit(r"[\p{L}\p{N}]")) & ~F.rlike("text", F.lit(CUES))
    return lines.where(plain).select(_words(F.col("text")).alias("words")).distinct()


def passages(docs: DataFrame) -> DataFrame:
    """``row, doc_id, line, last, text, words`` of every line that holds a word, and of every line end between two such lines.

    A passage over a line end has the last words of ``line`` and the first of what follows, as far as line ``last``.
    ``row`` tells rows of ``docs`` apart.
    """
    split = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.split("text", "\n").alias("lines"),
        F.regexp_extract_all("text", F.lit(_FOLLOWING), F.lit(1)).alias("next"),
    )
    lines = split.select("row", "doc_id", F.posexplode(F.arrays_zip("lines", "next")).alias("line", "at"))
    lines = lines.select("row", "doc_id", "line", F.col("at.lines").alias("text"), F.col("at.next").alias("next"))
    worded = lines.where(F.rlike("text", F.lit(r"[\p{L}\p{N}]"))).withColumn("words", _words(F.col("text")))
    alone = F.struct(F.col("line").alias("last"), "text", "words")
    ending = F.slice("words", F.greatest(F.size("words") - REACH, F.lit(0)) + 1, REACH)
    joined = F.struct(
        (F.col("line") + F.size(F.split("next", "\n"))).alias("last"),
        F.concat_ws("\n", "text", "next").alias("text"),
        F.concat(ending, _words(F.col("next"))).alias("words"),
    )
    both = F.when(F.col("next") != "", F.array(alone, joined)).otherwise(F.array(alone))
    return worded.select("row", "doc_id", "line", F.explode(both).alias("passage")).select("row", "doc_id", "line", "passage.*")


def _without_overlaps(found: DataFrame) -> DataFrame:
    """One row per statement, of passages that may show the same one several times.

    The shortest passage of a family stands for those that start earlier and
    hold it too. What is unknown by itself goes if it is part of a notice of a
    known family.
    """
    near = Window.partitionBy("row").orderBy("line")
    passage = F.struct("line", "last", "family")
    joined = F.col("last") > F.col("line")

    def inner(other: Column) -> Column:
        starts_later = (other["line"] > F.col("line")) | (other["last"] == other["line"])
        alike = (F.col("family") == UNKNOWN) | (other["family"] == F.col("family"))
        return (other["line"] <= F.col("last")) & starts_later & alike

    def outer(other: Column) -> Column:
        return (other["last"] >= F.col("line")) & (other["last"] > other["line"]) & (other["family"] != UNKNOWN)

    # A passage reaches at most as many lines ahead as it has words there.
    ahead = found.withColumn("others", F.collect_list(passage).over(near.rangeBetween(0, REACH)))
    shortest = ahead.where(~(joined & F.exists("others", inner))).drop("others")
    behind = shortest.withColumn("others", F.collect_list(passage).over(near.rangeBetween(-REACH, 0)))
    return behind.where(~((F.col("family") == UNKNOWN) & F.exists("others", outer))).drop("others")


def _contained(own: Column, spoken: Column, wording: str) -> Column:
    """Share of the word pairs of ``wording`` among a passage's own; 0 unless its words, ``spoken``, have the decisive part."""
    parts = _pairs(_words(F.lit(_plain(wording))))
    decisive = " ".join(re.findall(r"\w+", wording[wording.index("[") : wording.index("]")].lower()))
    return F.when(F.contains(spoken, F.lit(f" {decisive} ")), F.size(F.array_intersect(parts, own)) / F.size(parts)).otherwise(0.0)


def _tagged(text: Column, identifiers: tuple[str, ...]) -> Column:
    """1 if a licence tag in ``text`` names one of the ``identifiers`` and nothing else."""
    names = "|".join(re.escape(name) for name in identifiers)
    pattern = rf"(?i)SPDX-License-Identifier:\s*(?:{names})(?:-only|-or-later|\+)?(?![\w.+-]|\s+(?:OR|AND|WITH)\b)"
    return F.when(F.rlike(text, F.lit(pattern)), 1.0).otherwise(0.0)


def _plain(wording: str) -> str:
    return wording.replace("[", "").replace("]", "")


def _examples(spark: SparkSession, ordinary: DataFrame) -> DataFrame:
    """``words, label, weight``: wordings alone and set into ordinary text, and the ordinary text itself."""
    known = [(f, _plain(w)) for f, texts in WORDINGS.items() for w in texts]
    known += [(f, _TAG + name) for f, names in IDENTIFIERS.items() for name in names]
    known += [(UNKNOWN, w) for w in OTHER_WORDINGS] + [(ORDINARY, w) for w in ORDINARY_WORDINGS]
    rows = [(n, float(FAMILIES.index(f)), w) for n, (f, w) in enumerate(known)]
    stated = spark.createDataFrame(rows, "n int, label double, wording string").withColumn("words", _words(F.col("wording")))
    alone = stated.select("words", "label", F.lit(5.0).alias("weight"))
    plain = ordinary.select("words", F.lit(0.0).alias("label"), F.lit(1.0).alias("weight"))
    # Every ordinary paragraph also surrounds one of the wordings.
    around = ordinary.select(F.slice("words", 1, 20).alias("some"), F.pmod(F.xxhash64("words"), F.lit(len(rows))).alias("n"))
    inside = F.concat(F.slice("some", 1, 10), "words", F.slice("some", 11, 10))
    within = around.join(F.broadcast(stated), "n").select(inside.alias("words"), "label", F.lit(0.2).alias("weight"))
    return alone.union(plain).union(within)


def _steps() -> Pipeline:
    """Words and word pairs that occur in two examples or more, then the classifier."""
    return Pipeline(
        stages=[
            NGram(n=2, inputCol="words", outputCol="pairs"),
            SQLTransformer(statement="SELECT *, concat(words, pairs) AS grams FROM __THIS__"),
            CountVectorizer(inputCol="grams", outputCol="counts", vocabSize=1 << 14, minDF=2, binary=True),
            Normalizer(inputCol="counts", outputCol="terms"),
            LogisticRegression(featuresCol="terms", weightCol="weight", family="multinomial", regParam=1e-4, maxIter=30),
        ]
    )


def _licence_odds() -> Column:
    """Log odds that a passage is not ordinary text."""
    ordinary = F.greatest(F.least(F.col("chances")[0], F.lit(1 - 1e-9)), F.lit(1e-9))
    return F.log((1 - ordinary) / ordinary)


def fit_licences(docs: DataFrame, fit_paragraphs: int = FIT_PARAGRAPHS) -> LicenceModel:
    """Fit the classifier, taking ordinary text from about ``fit_paragraphs`` paragraphs of ``docs``."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    examples = _examples(spark, ordinary_lines(docs, fit_paragraphs)).repartition(4).checkpoint()
    aside = (F.pmod(F.xxhash64("words"), F.lit(4)) == 0) & (F.col("weight") <= 1)
    model = _steps().fit(examples.where(~aside))
    if examples.where(aside).select(F.col("label") > 0).distinct().count() < 2:
        return LicenceModel(model, 1.0, 0.0)  # too little text to calibrate on
    held = model.transform(examples.where(aside)).withColumn("chances", vector_to_array("probability"))
    seen = VectorAssembler(inputCols=["odds"], outputCol="seen").transform(
        held.select("weight", _licence_odds().alias("odds"), (F.col("label") > 0).cast("double").alias("licence"))
    )
    calibration = LogisticRegression(featuresCol="seen", labelCol="licence", weightCol="weight", regParam=1e-3).fit(seen)
    return LicenceModel(model, float(calibration.coefficients[0]), float(calibration.intercept))


def licence_paragraphs(docs: DataFrame, fit_paragraphs: int = FIT_PARAGRAPHS) -> DataFrame:
    """Every licence statement: ``doc_id, line, family, certainty, contained, text``.

    ``line`` is the line that it stands in or, if it is wrapped over several,
    starts in; ``text`` is that line, with the words that follow if wrapped.
    ``certainty`` is the calibrated chance that this text states a licence,
    ``contained`` the largest share of one of the family's wordings found in
    it (0 for ``unknown``). Null, empty and blank texts state nothing; repeated rows are
    reported alike; a table without text gives no rows.
    """
    docs = docs.select("doc_id", "text")
    fitted = fit_licences(docs, fit_paragraphs)
    found = passages(docs)
    scored = fitted.classifier.transform(found.withColumn("weight", F.lit(1.0))).withColumn("chances", vector_to_array("probability"))
    # Calibrated chances of a half or more, as a bound on the classifier's own: one look at it decides on each row.
    most_ordinary = 1 / (1 + math.exp(-fitted.intercept / fitted.slope))
    certainty = 1 / (1 + F.exp(-(_licence_odds() * fitted.slope + fitted.intercept)))
    families = F.slice("chances", 2, len(FAMILIES) - 1)
    best = F.array_position(families, F.array_max(families)).cast("int")
    likely = (
        scored.where(F.col("chances")[0] <= most_ordinary)
        .select("row", "doc_id", "line", "last", "text", "words", certainty.alias("certainty"), best.alias("best"))
        .withColumn("guess", F.get(F.array(*[F.lit(f) for f in FAMILIES]), F.col("best")))
        .withColumn("own", _pairs(F.col("words")))
    )
    spoken = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    shares = [
        F.struct(
            F.greatest(
                *[_contained(F.col("own"), spoken, wording) for wording in wordings],
                _tagged(F.col("text"), IDENTIFIERS[family]) if family in IDENTIFIERS else F.lit(0.0),
            ).alias("share"),
            (F.col("guess") == family).alias("guessed"),
            F.lit(family).alias("family"),
        )
        for family, wordings in WORDINGS.items()
    ]
    # The classifier's guess counts if its wordings confirm it, else a family whose wordings do.
    fits = F.filter(F.array(*shares), lambda x: x["share"] >= CONTAINED)
    best_fit = F.array_max(F.transform(fits, lambda x: F.struct(x["guessed"], x["share"], x["family"])))
    confirmed = likely.withColumn("fit", best_fit)
    family = F.coalesce("fit.family", F.lit(UNKNOWN))
    confirmed = confirmed.withColumn("contained", F.coalesce("fit.share", F.lit(0.0)))
    stated = _without_overlaps(confirmed.withColumn("family", family))
    return stated.select("doc_id", "line", "family", "certainty", "contained", "text")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence statements of all documents."""
    return licence_paragraphs(spark.read.parquet(f"{data_dir}/documents.parquet"))
