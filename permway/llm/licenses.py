"""Licence scan: a trained classifier names the licence family of a notice, templates confirm it.

Texts are cut into sentences, which may be wrapped over lines and stand in comment
marks. A multinomial logistic regression over hashed word n-grams names the family
of every sentence that speaks of licences. How sure it must be that a sentence is
a notice at all is calibrated on examples kept out of training. Last, the sentence
is compared with the family's templates: it has to hold one of its names, or to
consist of words of its licence text. Everything runs as DataFrame and Spark ML
transformations.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What each licence family is called.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0", "Apache License", "Apache-2.0", "Apache Software License"),
    "MIT": ("MIT License", "MIT", "MIT/X11 License", "Expat License"),
    "GPL": ("GNU General Public License", "GPL", "GPL-3.0-or-later", "GPLv2", "GNU GPL", "GNU General Public License, version 3"),
    "LGPL": ("GNU Lesser General Public License", "LGPL", "LGPL-2.1-or-later", "GNU LGPL", "LGPLv3"),
    "BSD": ("BSD License", "BSD-3-Clause", "3-clause BSD License", "BSD-style license", "BSD-2-Clause", "BSD"),
    "MPL": ("Mozilla Public License, v. 2.0", "MPL-2.0", "MPL", "Mozilla Public License"),
    "CC-BY": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License", "CC-BY-3.0"),
    "CC-BY-SA": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License", "CC-BY-SA-3.0"),
    "CC-BY-NC": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License", "CC-BY-NC-3.0"),
}
#: Names that are words of other languages too, or otherwise prove little alone, and how they stand in notices.
WEAK_NAMES = {"MIT": ("MIT licensed", "under MIT", "under the MIT", "under a MIT", "under an MIT", "Identifier: MIT", "License: MIT")}
#: Sentences of the public licence texts.
TEXTS = {
    "Apache-2.0": (
        "You may not use this file except in compliance with the License",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied",
        "See the License for the specific language governing permissions and limitations under the License",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution",
    ),
    "MPL": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
}
#: How notices speak of a licence.
FRAMES = (
    "{}", "Licensed under the {}", "Released under {}", "This project is licensed under the terms of the {}", "SPDX-License-Identifier: {}",
    "Distributed under the {}, see the LICENSE file", "The code is available under the {}", "This work is published under {}", "License: {}",
    "Use of this source code is governed by a {} that can be found in the LICENSE file",
)
#: What the same frames hold when no family is meant.
OTHER_NAMES = (
    "new license", "terms of the contract", "license of the city", "supervision of the board", "company license", "old name", "agreement",
    "commercial license", "same conditions", "transport act", "ISC License", "license",
)
#: Sentences that use words of licences, or names of families, for something else.
OTHERS = (
    "The driver showed a license at the station", "All rights reserved", "A license fee is due every year", "A license plate was lost",
    "Permission to enter is granted at the gate", "The terms of the contract were redistributed", "Copyright by the author",
    "She studied at MIT and has a driving license", "The Apache helicopter landed", "The Mozilla office is closed", "You may not use this door",
    "The creative team has no license to sell food", "Version 2.0 of the timetable is out", "The warranty ends after two years",
    "The pilot lost the license in May", "The license of the restaurant was not renewed", "The general public has no permission to enter",
)
UNKNOWN = "unknown"
#: Words too ordinary to tell anything about a licence.
STOP_WORDS = tuple("a an and any are as at be by for from in is it of on or that the this to with you".split())
#: A sentence without a name must share so many words with its family's text, and this part of its own.
MIN_SHARED_WORDS, MIN_SHARE = 5, 0.7
MIN_CHANCE = 0.5
#: Sentences of over ``WINDOW`` words are judged in windows that overlap by half.
WINDOW = 60
#: A sentence without any of these is no notice; they are looked up before anything else is done.
CUE = (
    r"licen[cs]|gpl|apache|mozilla|creative commons|permission|redistribut|free software"
    r"|\bmpl\b|\bbsd\b|\bcc[ -]by\b|\bunder (?:the )?(?:mit|expat)\b"
)
#: Steps that turn text in lower case into words with blanks between and ``|`` at the end of sentences.
CLEANING = (
    ("licenc", "licens"), (r"\bv\. (?=[0-9])", "v"), (r"[.!?;]+(?=[\s\"')\]]|$)|:\s*$", " | "), (r"[^\p{L}\p{N}.|]+", " "),
    (r"(?<![\p{L}\p{N}])\.+|\.+(?![\p{L}\p{N}])", " "), (r"\b(l?gpl|mpl)(?=v?[0-9])", "$1 "),
)


@dataclass(frozen=True)
class LicenseModel:
    """The family classifier, and the line that turns its log odds for "a notice" into a calibrated chance."""

    families: PipelineModel
    slope: float
    offset: float


def _clean(text: Column) -> Column:
    text = F.lower(text)
    for pattern, by in CLEANING:
        text = F.regexp_replace(text, pattern, by)
    return text


def _words(text: Column) -> Column:
    return F.filter(F.split(text, "[ |]+"), lambda w: (w != "") & ~w.startswith("@"))


def _notice_odds(scored: DataFrame) -> Column:
    """Log odds that a sentence is a notice of any family; ``unknown`` is the last class."""
    unknown = F.greatest(F.get(vector_to_array("probability"), F.lit(len(NAMES))), F.lit(1e-9))
    return F.log(F.greatest(1 - unknown, F.lit(1e-9)) / unknown)


def train_classifier(spark: SparkSession) -> LicenseModel:
    """Fit the classifier on two thirds of the examples and calibrate it on the rest; their table is small and fixed."""
    families = [*NAMES, UNKNOWN]
    examples = [(frame.format(n), f) for f, names in NAMES.items() for n in names for frame in FRAMES]
    examples += [(t, f) for f, texts in TEXTS.items() for t in texts for _ in range(3)]
    examples += [(frame.format(n), UNKNOWN) for n in OTHER_NAMES for frame in FRAMES] + [(t, UNKNOWN) for t in OTHERS for _ in range(3)]
    rows = [(k % 3 == 2, text, float(families.index(f))) for k, (text, f) in enumerate(examples)]
    table = (
        spark.createDataFrame(rows, "held_out boolean, notice string, family double").coalesce(1)
        .select("held_out", "family", _words(_clean(F.col("notice"))).alias("words"))
    )
    steps = [
        NGram(n=2, inputCol="words", outputCol="pairs"), NGram(n=3, inputCol="words", outputCol="triples"),
        *(HashingTF(inputCol=c, outputCol=f"{c}_hashed", numFeatures=1 << 13, binary=True) for c in ("words", "pairs", "triples")),
        VectorAssembler(inputCols=["words_hashed", "pairs_hashed", "triples_hashed"], outputCol="features"),
        LogisticRegression(labelCol="family", regParam=0.002, maxIter=60, family="multinomial"),
    ]
    model = Pipeline(stages=steps).fit(table.where("not held_out"))
    scored = model.transform(table.where("held_out"))
    odds = scored.select(_notice_odds(scored).alias("odds"), (F.col("family") < len(NAMES)).cast("double").alias("known"))
    line = LogisticRegression(labelCol="known", featuresCol="x", regParam=0.01).fit(VectorAssembler(inputCols=["odds"], outputCol="x").transform(odds))
    return LicenseModel(model, float(line.coefficients[0]), float(line.intercept))


def _sentences(lines: Column) -> Column:
    """Sentences of a text as words, with ``@n`` before the first word that each takes from line ``n``."""
    marked = F.transform(lines, lambda x, k: F.when(F.trim(x) == "", "|").otherwise(
        F.concat(F.lit("@"), k + 1, F.lit(" "), F.replace(_clean(x), F.lit("|"), F.concat(F.lit("| @"), k + 1, F.lit(" "))))
    ))
    return F.split(F.regexp_replace(F.array_join(marked, " "), r"@[0-9]+\s+(?=[@|])", ""), r"\|")


def _template_words() -> tuple[Column, Column]:
    """By family: the words of its names and text, and its names between blanks."""
    def plain(text: str) -> str:
        text = text.lower()
        for pattern, by in CLEANING:
            pattern = pattern.replace(r"\p{L}\p{N}", "a-z0-9")
            text = re.sub(pattern, by.replace("$", "\\"), text)
        return " ".join(text.replace("|", " ").split())

    words, names = [], []
    for family, called in NAMES.items():
        own = " ".join(plain(t) for t in (*called, *TEXTS.get(family, ()), *FRAMES)).split()
        words.append(F.array(*map(F.lit, sorted(set(own) - set(STOP_WORDS)))))
        names.append(F.array(*(F.lit(f" {plain(n)} ") for name in called for n in WEAK_NAMES.get(name, (name,)))))
    return F.array(*words), F.array(*names)


def find_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """One row per sentence and licence family it grants.

    Columns: ``doc_id``, first ``line`` (from 1), ``family``, calibrated ``chance`` that
    it is a notice, ``template_share`` (the part of its words that the family's
    templates have) and its lines as ``paragraph``. Documents without a notice, with
    an empty or with a null text have no row; repeated rows give repeated notices.
    """
    cue = F.lit(f"(?i)(?:{CUE})")
    texts = docs.where(F.regexp_like("text", cue)).select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.split("text", "\n").alias("lines")
    )
    # As the output of a generator the sentences are made once, not at each of their uses.
    sentences = texts.select("row", "doc_id", "lines", F.posexplode_outer(_sentences(F.col("lines"))).alias("sentence", "marked"))
    sentences = sentences.where(F.regexp_like(F.regexp_replace("marked", "@[0-9]+ +", ""), cue))
    tokens = F.filter(F.split("marked", " +"), lambda w: w != "")
    cut = sentences.select("row", "doc_id", "lines", "sentence", F.explode_outer(F.array(tokens)).alias("all"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("all") - WINDOW // 2), F.lit(WINDOW // 2))
    windows = cut.select("row", "doc_id", "lines", "sentence", "all", F.explode_outer(starts).alias("start")).withColumn(
        "tokens", F.slice("all", F.col("start"), F.lit(WINDOW))
    ).withColumn("words", F.filter("tokens", lambda w: ~w.startswith("@")))

    scored = model.families.transform(windows)
    chances = F.slice(vector_to_array("probability"), 1, len(NAMES))
    scored = scored.select(
        "row", "doc_id", "lines", "sentence", "all", "start", "tokens", "words",
        (1 / (1 + F.exp(-(model.slope * _notice_odds(scored) + model.offset)))).alias("chance"),
        (F.array_position(chances, F.array_max(chances)) - 1).cast("int").alias("k"),
    ).where(F.col("chance") >= MIN_CHANCE)

    template_words, names = _template_words()
    ordinary = F.array(*map(F.lit, STOP_WORDS))
    known = scored.withColumn("own", F.get(template_words, "k"))
    places = F.filter(F.sequence(F.lit(1), F.size("tokens")), lambda p: F.array_contains("own", F.get("tokens", p - 1)))
    known = known.withColumn("places", places).where(F.size("places") > 0)
    first, last = F.array_min("places"), F.array_max("places")
    stretch = F.filter(F.slice("tokens", first, last - first + 1), lambda w: ~w.startswith("@") & ~F.array_contains(ordinary, w))
    line_at = lambda place: F.substring(F.element_at(
        F.filter(F.slice("all", F.lit(1), F.col("start") - 1 + place), lambda w: w.startswith("@")), -1
    ), 2, 20).cast("long")
    spoken = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    compared = known.select(
        "row", "doc_id", "lines", "sentence", "k", "chance", line_at(first).alias("line"), line_at(last).alias("end"),
        (F.size(F.array_intersect(stretch, "own")) / F.size(F.array_distinct(stretch))).alias("template_share"),
        F.size(F.array_intersect(stretch, "own")).alias("shared"), F.exists(F.get(names, "k"), lambda n: F.contains(spoken, n)).alias("named"),
    ).where(F.col("named") | ((F.col("shared") >= MIN_SHARED_WORDS) & (F.col("template_share") >= MIN_SHARE)))
    return (
        compared.withColumn("paragraph", F.array_join(F.slice("lines", F.col("line").cast("int"), (F.col("end") - F.col("line") + 1).cast("int")), "\n"))
        .groupBy("row", "sentence", "k").agg(F.max_by(F.struct("doc_id", "line", "chance", "template_share", "paragraph"), F.struct("chance", -F.col("line"))).alias("best"))
        .select("best.doc_id", "best.line", F.get(F.array(*map(F.lit, NAMES)), F.col("k")).alias("family"), "best.chance", "best.template_share", "best.paragraph")
    )
