"""Find the licence of each file from notices in it, licence files, and the folders above.

Notices and templates become sparse TF-IDF vectors over their words; a notice takes the template
with the highest cosine. A notice is a line, or as many words as a template has, over line ends and
inside long lines; whole licence files are compared with whole licences. Only files whose licence is not their own look upwards: each inherits
the licence of the licence file in the nearest folder above, found by joining on folder paths.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkit.llm.common import stored

#: Usual wordings of licence notices.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]
#: Names that stand in a notice after 'released under' and the like.
NAMES = [
    ("AGPL-3.0", "the GNU Affero General Public License, version 3"), ("Apache-2.0", "the Apache License 2.0"), ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"), ("CC-BY-4.0", "CC BY 4.0"), ("CC-BY-NC-4.0", "CC BY-NC 4.0"), ("CC-BY-NC-ND-4.0", "CC BY-NC-ND 4.0"),
    ("CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0"), ("CC-BY-ND-4.0", "CC BY-ND 4.0"), ("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"), ("GPL-2.0", "the GNU General Public License, version 2"),
    ("GPL-3.0", "the GNU General Public License, version 3"), ("LGPL-2.1", "the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3"), ("MIT", "the MIT License"), ("MPL-2.0", "the Mozilla Public License 2.0"),
]
#: The file header of the GNU licences.
GNU_HEADER = ("{} is free software: you can redistribute it and/or modify it under the terms of the GNU {} License as published by "
              "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
GNU = [("AGPL-3.0", "Affero General Public", "3"), ("GPL-2.0", "General Public", "2"), ("GPL-3.0", "General Public", "3"),
       ("LGPL-2.1", "Lesser General Public", "2.1"), ("LGPL-3.0", "Lesser General Public", "3")]
#: Least cosine of a licence file and a whole licence; different licences of one family are below it.
WHOLE = 0.97
HINT = r"(?i)licen[cs]e|permi(t|ssion)|redistribut|spdx"
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)[^/]*$"


def notices(spark: SparkSession) -> DataFrame:
    named = [(name, f"{verb} under {words}") for name, words in NAMES for verb in ("Licensed", "Released", "Distributed")]
    headers = [(name, GNU_HEADER.format("This program", words, version)) for name, words, version in GNU]
    return spark.createDataFrame(NOTICES + named + headers, "license string, notice string")


def license_texts(spark: SparkSession) -> DataFrame:
    """Whole licences, as they stand in licence files."""
    files = sorted((Path(__file__).parent / "license_texts").glob("*.txt"))
    return spark.createDataFrame([(f.stem, f.read_text("utf-8")) for f in files], "license string, notice string")


def terms(text: Column) -> Column:
    """The words of a notice: letters and digits, with dots and hyphens inside."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([a-z0-9]+(?:[.-][a-z0-9]+)*)"), F.lit(1))


def passages(words: Column, templates: DataFrame) -> Column:
    """Parts of a text, given as ``terms``, that may be one of ``templates``, as many words long as that template.

    Each is laid so that a word such as 'license' stands where the template has it, and holds at least
    half of the template's words. Line ends and comment signs do not count.
    """
    known = F.posexplode(terms(F.col("notice"))).alias("before", "word")
    rows = (templates.select(terms(F.col("notice")).alias("words"), known).where(F.col("word").rlike(HINT)).distinct().collect())
    places: dict[str, list[Column]] = {}
    for row in rows:
        place = F.struct(F.lit(row.before).alias("before"), F.array(*map(F.lit, row.words)).alias("words"))
        places.setdefault(row.word, []).append(place)
    if not places:
        return F.array().cast("array<string>")

    def around(word: str, all_places: list[Column]) -> Column:
        hits = F.filter(F.transform(words, lambda w, i: F.when(w == word, i)), lambda i: i.isNotNull())

        def laid(i: Column, place: Column) -> Column:
            start = F.greatest(i - place["before"], F.lit(0))
            part = F.slice(words, start + 1, i - place["before"] + F.size(place["words"]) - start)
            alike = 2 * F.size(F.array_intersect(part, place["words"])) >= F.size(F.array_distinct(place["words"]))
            return F.when(alike, F.array_join(part, " "))

        return F.flatten(F.transform(hits, lambda i: F.transform(F.array(*all_places), lambda place: laid(i, place))))

    return F.array_compact(F.array_distinct(F.concat(*(around(w, p) for w, p in places.items()))))


def best_license(found: DataFrame, templates: DataFrame, least: float) -> DataFrame:
    """The template nearest to each distinct ``notice``, by its hash ``id``, where the cosine reaches ``least``.

    Words that no template has count with the weight of a word of one template. Equal cosines go
    to the first licence by name.
    """
    names = templates.where("notice is not null").select("license", "notice").distinct()
    size = names.count()
    words = names.select("license", "notice", F.explode(F.array_distinct(terms(F.col("notice")))).alias("term"))
    weights = words.groupBy("term").agg((F.log(F.lit(size + 1) / (F.count("*") + 1)) + 1).alias("idf"))
    rarest = F.lit(1.0) + F.log(F.lit((size + 1) / 2))

    def entries(table: DataFrame, keys: list[str]) -> DataFrame:
        return (table.select(*keys, F.explode(terms(F.col("notice"))).alias("term")).groupBy(*keys, "term").agg(F.count("*").alias("n"))
                .join(weights, "term", "left").withColumn("weight", F.col("n") * F.coalesce("idf", rarest)).drop("idf", "n"))

    own = entries(found.select("notice").distinct().select(F.xxhash64("notice").alias("id"), "notice"), ["id"])
    other = entries(names, ["license", "notice"]).toDF("term", "license", "template", "template_weight")
    norm = F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm")
    far = F.sqrt(F.sum(F.col("template_weight") * F.col("template_weight"))).alias("template_norm")
    dots = own.join(other, "term").groupBy("id", "license", "template").agg(F.sum(F.col("weight") * F.col("template_weight")).alias("dot"))
    scored = (dots.join(own.groupBy("id").agg(norm), "id").join(other.groupBy("license", "template").agg(far), ["license", "template"])
              .withColumn("cosine", F.round(F.col("dot") / F.col("norm") / F.col("template_norm"), 9)).where(F.col("cosine") >= least))
    best = F.min(F.struct((-F.col("cosine")).alias("order"), "license")).alias("best")
    return scored.groupBy("id").agg(best).select("id", "best.license", (-F.col("best.order")).alias("cosine"))


def scan_licenses(files: DataFrame, templates: DataFrame, least: float = 0.6) -> DataFrame:
    """The licence of each row of ``files`` (``path``, ``text``), if one can be told.

    Every line of a text that names a licence, copyright terms or a permission is a notice, and so is
    every passage that may be a template. A licence file that holds a whole licence has that one,
    whatever else it names. Returns
    ``path``, ``license``, ``cosine`` and ``source``: 'notice' for a file's own (the best of several),
    'folder' for one inherited from the licence file in the nearest folder above (its own folder
    included), NULL if there is none. Rows that share a path share the result; a NULL path has
    no folder.
    """
    hinted = files.where(F.col("text").rlike(HINT)).select("path", "text", terms(F.col("text")).alias("words"))
    lines = F.transform(F.filter(F.split("text", "\n"), lambda x: x.rlike(HINT)), F.trim)
    named = hinted.select("path", F.explode(F.array_distinct(F.concat(lines, passages(F.col("words"), templates)))).alias("notice")).distinct()
    named = stored(named, "licence-notices")
    whole = hinted.where(F.col("path").rlike(LICENSE_FILE)).select("path", F.col("text").alias("notice"))
    found = (named.join(best_license(named, templates, least), F.xxhash64("notice") == F.col("id")).withColumn("part", F.lit(True))
             .unionByName(whole.join(best_license(whole, license_texts(files.sparkSession), WHOLE), F.xxhash64("notice") == F.col("id"))
                          .withColumn("part", F.lit(False))))
    best = F.min(F.struct("part", (-F.col("cosine")).alias("order"), "license")).alias("best")
    own = stored(found.groupBy("path").agg(best).select("path", "best.license", (-F.col("best.order")).alias("cosine")), "own-licences")

    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    by_folder = (own.where(F.col("path").rlike(LICENSE_FILE)).groupBy(folder.alias("folder"))
                 .agg(F.min(F.struct("path", "license", "cosine")).alias("given")))
    folders = files.where("path is not null").select(folder.alias("start")).distinct()
    parts = F.split("start", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = (folders.withColumn("folder", F.explode(F.array_distinct(above))).join(by_folder, "folder")
                 .groupBy("start").agg(F.max(F.struct(F.length("folder").alias("depth"), "given")).alias("nearest"))
                 .select("start", F.col("nearest.given").alias("given")))
    own = own.toDF("own_path", "own_license", "own_cosine")
    return (files.select("path", folder.alias("start")).join(own, F.col("path").eqNullSafe(F.col("own_path")), "left").join(inherited, "start", "left")
            .select("path", F.coalesce("own_license", "given.license").alias("license"), F.coalesce("own_cosine", "given.cosine").alias("cosine"),
                    F.when(F.col("own_license").isNotNull(), "notice").when(F.col("given").isNotNull(), "folder").alias("source")))
