"""Licence scans: a trained classifier names the licence family of a passage, and its template confirms it.

Sparse n-grams of words feed a multinomial logistic regression with an
elastic-net penalty. Every passage of a text is classified. Ordinary passages
form a class of their own, so do licences of other families. A licence whose
family stays under a probability calibrated on held-out notices is unknown.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NONE, UNKNOWN = "none", "unknown"
# Sentences of well-known public licences and of the notices that refer to them, by family.
TEMPLATES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT license.", "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
            "Permission to deal in the software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the software.",
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
            "The software is provided as is, without warranty of any kind, express or implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement.",
            "In no event shall the authors or copyright holders be liable for any claim, damages or other liability, arising from, out of or in connection with the software or the use or other dealings in the software."],
    "Apache": ["Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0", "Released under the Apache License 2.0.",
               "You may not use this file except in compliance with the License.",
               "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "BSD": ["Released under the BSD 3-Clause License.", "Licensed under the BSD license.", "SPDX-License-Identifier: BSD-3-Clause",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0-or-later", "Released under the GNU GPL.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
            "You should have received a copy of the GNU General Public License along with this program."],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "SPDX-License-Identifier: MPL-2.0",
            "Licensed under the Mozilla Public License."],
    "CC-BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License.", "SPDX-License-Identifier: CC-BY-4.0"],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "public-domain": ["This work is dedicated to the public domain.", "Released into the public domain under CC0 1.0.", "SPDX-License-Identifier: CC0-1.0"],
    "proprietary": ["All rights reserved.", "Alle Rechte vorbehalten.", "Todos los derechos reservados.", "Tous droits réservés.", "No part of this publication may be reproduced without the prior written permission of the copyright holder.",
                    "This software is proprietary and confidential."],
}
# Short notices in the languages of the corpus, and the names that stand in them.
NOTICES = ["Released under the {} license.", "This project is licensed under {}.", "Lizenziert unter der {}-Lizenz.", "Dieses Werk steht unter der {} Lizenz.",
           "Publicado bajo la licencia {}.", "Esta obra está bajo una licencia {}.", "Publié sous licence {}.", "Ce logiciel est distribué sous la licence {}."]
NAMES = {"MIT": ["MIT"], "Apache": ["Apache", "Apache 2.0"], "BSD": ["BSD", "BSD 3-Clause"], "GPL": ["GPL", "GNU GPL", "GNU General Public License"],
         "MPL": ["MPL", "Mozilla Public License"], "CC-BY": ["CC BY", "Creative Commons BY 4.0"], "CC-BY-SA": ["CC BY-SA", "Creative Commons BY-SA 4.0"],
         "CC-BY-NC": ["CC BY-NC", "Creative Commons BY-NC 4.0"], "public-domain": ["CC0", "public domain"]}
# Licences of other families: their names, and sentences that grant or limit rights.
OTHER_NAMES = ["ISC", "zlib", "Eclipse Public", "Boost Software", "Artistic", "SIL Open Font", "Python Software Foundation", "PostgreSQL"]
OTHER = ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
         "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely.",
         "This notice may not be removed or altered from any source distribution.", "Each contributor hereby grants a royalty-free copyright license to reproduce the contribution.",
         "Die Nutzung und Weitergabe der Software ist unter den folgenden Bedingungen gestattet.", "Se permite el uso y la redistribución del software bajo las siguientes condiciones.",
         "L'utilisation et la redistribution du logiciel sont autorisées sous les conditions suivantes."]
# Passages that use the words of licences without stating one.
UNRELATED = ["He lost his driving license.", "The license plate was stolen.", "She asked for permission to leave.", "Smoking is not permitted here.",
             "Copyright law is a difficult subject.", "They had a license to sell fish.", "He asked for his fishing license.", "Er hat seinen Führerschein und die Lizenz verloren.",
             "Perdió su licencia de conducir.", "Il a perdu sa licence de pêche."]
# Passages with these words are no examples of ordinary ones in training. Scans do not use them.
LICENCE_WORDS = "(?i)li[cz]en[csz]|copyright|spdx|permi(t|ssion)|redistribut|public domain|rights reserved|rechte vorbehalten|derechos reservados|droits réservés|creative commons|free software"


def passages(text: Column) -> Column:
    """Sentences and headings of a text; a line that goes on in lower case belongs to the one before."""
    return F.split(text, "(?<=[.!?])\\s+|[\\r\\n]+(?![ \\t]*\\p{Ll})")


def words(passage: Column) -> Column:
    return F.filter(F.split(F.lower(passage), "[^\\p{L}0-9]+"), lambda w: w != "")


def terms(of: Column) -> Column:
    """Words, and pairs of neighbouring words; the passage's two ends count as words in pairs."""
    framed = F.concat(F.array(F.lit("^")), of, F.array(F.lit("$")))
    return F.concat(of, F.zip_with(framed, F.concat(of, F.array(F.lit("$"))), lambda a, b: F.concat_ws(" ", a, b)))


@dataclass
class LicenseModel:
    hashing: HashingTF
    regression: LogisticRegressionModel
    families: list[str]
    least_probability: float
    templates: dict[str, list[str]]


def examples() -> dict[str, list[str]]:
    """All notices by family, those of other licences as ``unknown``."""
    found = {family: texts + [notice.format(name) for name in NAMES.get(family, []) for notice in NOTICES] for family, texts in TEMPLATES.items()}
    return found | {UNKNOWN: OTHER + [notice.format(name) for name in OTHER_NAMES for notice in NOTICES]}


def train(spark: SparkSession, ordinary: DataFrame, templates: dict[str, list[str]] | None = None, ordinary_rows: int = 500,
          ordinary_passages: int = 10_000, text_col: str = "text") -> LicenseModel:
    """Train on notices by family and on ordinary passages without licence words.

    Each notice appears whole, and with every other subset of its words left
    out, as notices are worded freely. Ordinary passages are ``ordinary_passages``
    of all those in about ``ordinary_rows`` documents, both chosen at random. The least
    probability is the one that nine in ten notices reach in a model that never
    saw them; a second model is then trained on all.
    """
    templates = templates or examples()
    families = [NONE, *templates]
    texts = {NONE: UNRELATED} | templates
    known = spark.createDataFrame([(float(k), n % 4 == 0, text) for k, family in enumerate(families) for n, text in enumerate(texts[family])],
                                  "label double, held_out boolean, passage string")
    altered = known.withColumn("id", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(7).cast("long")))).withColumn("w", words(F.col("passage"))).select(
        "label", "held_out", F.expr("filter(w, (x, k) -> id = 0 or pmod(xxhash64(id, k), 6) > 0)").alias("w"))
    share = min(1.0, ordinary_rows / max(1, ordinary.count()))
    plain = (ordinary.sample(share, 9).select(F.explode(passages(F.col(text_col).cast("string"))).alias("p")).where(~F.col("p").rlike(LICENCE_WORDS))
             .orderBy(F.xxhash64("p")).limit(ordinary_passages).select(F.lit(0.0).alias("label"), F.lit(False).alias("held_out"), words(F.col("p")).alias("w")))
    hashing = HashingTF(numFeatures=1 << 13, binary=True, inputCol="terms", outputCol="features")
    rows = hashing.transform(altered.union(plain).withColumn("terms", terms(F.col("w")))).repartition(4).persist()
    try:
        regression = LogisticRegression(family="multinomial", regParam=0.0005, elasticNetParam=0.3, maxIter=40, standardization=False)
        right = vector_to_array("probability")[F.col("label").cast("int")]
        unseen = regression.fit(rows.where("not held_out")).transform(rows.where("held_out and label > 0"))
        reached = unseen.agg(F.percentile_approx(right, 0.1)).first()[0]
        model = regression.fit(rows)
    finally:
        rows.unpersist()
    return LicenseModel(hashing, model, families, min(0.9, max(0.3, reached or 0.5)), templates)


def scan(docs: DataFrame, model: LicenseModel, least_overlap: float = 0.6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence statements in whole texts: ``id, passage_no, passage, family, probability, overlap``.

    A passage states a licence if that is likelier than an ordinary passage, and
    if it is 95 percent sure or shares half its words with a notice.
    ``family`` is ``unknown`` where its probability is too low or where less than
    ``least_overlap`` of the passage's words, or of a notice's, occur in the
    other. Null and empty texts have no rows; repeated rows are scanned each;
    columns other than id and text are ignored.
    """
    found = docs.select(F.col(id_col), F.posexplode(passages(F.col(text_col).cast("string"))).alias("passage_no", "passage"))
    # As the output of a generator, the words are split once, not again for each use.
    found = found.select("*", F.explode(F.array(words(F.col("passage")))).alias("w"))
    scored = model.regression.transform(model.hashing.transform(found.where(F.size("w") > 0).withColumn("terms", terms(F.col("w")))))
    probabilities = vector_to_array("probability")
    named = scored.where(probabilities[0] < 0.5).select(id_col, "passage_no", "passage", "w", (1 - probabilities[0]).alias("licence"), F.slice(probabilities, 2, len(model.families)).alias("p"))
    named = named.withColumn("probability", F.array_max("p")).withColumn(
        "best", F.get(F.array(*map(F.lit, model.families[1:])), (F.array_position("p", F.col("probability")) - 1).cast("int")))
    own = F.create_map(*(x for family, texts in model.templates.items() for x in (F.lit(family), F.array(*(F.array(*map(F.lit, _plain_words(t))) for t in texts)))))

    def overlap(template: Column) -> Column:
        common = F.size(F.array_intersect("w", template))
        return common / F.greatest(F.lit(1), F.least(F.size(F.array_distinct("w")), F.size(F.array_distinct(template))))

    named = named.withColumn("overlap", F.array_max(F.transform(own[F.col("best")], overlap))).where((F.col("licence") >= 0.95) | (F.col("overlap") >= 0.5))
    sure = (F.col("probability") >= model.least_probability) & (F.col("overlap") >= least_overlap)
    return named.select(id_col, "passage_no", "passage", F.when(sure, F.col("best")).otherwise(UNKNOWN).alias("family"), "probability", "overlap")


def _plain_words(text: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()
