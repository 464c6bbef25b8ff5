"""License notices in texts, found by min-hash and confirmed by their shingles.

A text is read in overlapping windows of words. Windows whose min-hashes agree
with a template's in one band are compared with it exactly: the share of the
template's shingles that the window contains decides. Where templates of two
licenses are nearly alike, as for two versions of one license, the shingles that
tell them apart must all be there. Only built-in SQL functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.storage import table

#: Notices by SPDX identifier, as they commonly stand in files.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    # Both licenses begin so; which one it is, their later clauses tell.
    "BSD-2-Clause OR BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
#: Passages of the standard headers and of the licenses themselves, of 17 words at most: the longest sets the size of all windows.
PASSAGES = [
    ("0BSD", "for any purpose with or without fee is hereby granted. THE SOFTWARE IS PROVIDED"),
    ("AGPL-3.0", "GNU Affero General Public License as published by the Free Software Foundation, either version 3 of"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD-2-Clause", "other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE"),
    ("BSD-3-Clause", "names of its contributors may be used to endorse or promote products derived from this software"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
    ("GPL-2.0", "GNU General Public License as published by the Free Software Foundation; either version 2 of"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License as published by the Free Software Foundation, either version 3 of"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("ISC", "for any purpose with or without fee is hereby granted, provided that the above copyright notice"),
    ("LGPL-2.1", "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MIT", "Licensed under the MIT License"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications"),
]
SHINGLE = 2
CONTAINED = 0.85
MISSED = 1e-4


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits; marks around and between them do not count."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(tokens: Column) -> Column:
    """Hashes of all runs of two words of an array with two or more."""
    return F.zip_with(
        F.slice(tokens, F.lit(1), F.size(tokens) - 1), F.slice(tokens, F.lit(2), F.size(tokens) - 1), lambda a, b: F.xxhash64(a, b)
    )


def signature(hashes: Column, bands: int) -> Column:
    """One min-hash for each band, each mixed with its band's number."""
    return F.transform(
        F.sequence(F.lit(1), F.lit(bands)),
        lambda band: F.xxhash64(band, F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, band)))),
    )


def find_notices(docs: DataFrame, notices: Iterable[tuple[str, str]] = (*NOTICES.items(), *PASSAGES)) -> DataFrame:
    """One row (``doc_id``, ``license``, ``containment``, ``word``) for each license that a text has a notice of.

    ``word`` is where the best window starts. Windows are twice as long as the
    longest notice and overlap by half, so each passage lies whole in one. The
    number of bands follows from that length: a window with a whole notice
    misses it with chance ``MISSED`` at most. A null or empty text, or one of a
    single word, gives no row; rows that repeat an id are searched together.
    """
    spark = docs.sparkSession
    templates = spark.createDataFrame(list(notices), "license string, notice string").select(
        "license", shingles(words(F.col("notice"))).alias("shingles"), words(F.col("notice")).alias("words")
    )
    # The templates are this function's argument and as few as that.
    rows = templates.collect()
    step = max(len(r["words"]) for r in rows)
    least = min(len(r["shingles"]) for r in rows) / (2 * step - 1)
    bands = math.ceil(math.log(MISSED) / math.log(1 - least * CONTAINED))
    signed = templates.select("license", "shingles", signature(F.col("shingles"), bands).alias("bands"))

    def decisive(row: Row) -> Column:
        own, apart = set(row["shingles"]), set()
        for other in rows:
            if other["license"] != row["license"] and len(own & set(other["shingles"])) >= CONTAINED * len(own):
                apart |= own - set(other["shingles"])
        return F.array(*map(F.lit, sorted(apart))).cast("array<bigint>")

    known = F.array(
        *[
            F.struct(F.lit(r["license"]).alias("license"), F.lit(r["shingles"]).alias("shingles"), F.lit(r["bands"]).alias("bands"), decisive(r).alias("decisive"))
            for r in signed.collect()
        ]
    )
    # Every template keeps most of its shingles in a match, so a text without any of these words has none.
    text = F.lower(F.col("text"))
    anchors = {word for r in rows for word in _anchors(r["words"])}
    hinted = F.lit(False)
    for word in sorted(anchors):
        hinted = hinted | F.contains(text, F.lit(word))
    tokens = docs.where(hinted).select("doc_id", words(F.col("text")).alias("words")).where(F.size("words") >= SHINGLE)
    hashed = tokens.select("doc_id", shingles(F.col("words")).alias("all"))
    starts = F.sequence(F.lit(0), F.floor((F.size("all") - 1) / step).cast("int"))
    windows = hashed.select("doc_id", "all", F.explode(starts).alias("k")).select(
        "doc_id", (F.col("k") * step).alias("word"), F.slice("all", F.col("k") * step + 1, F.lit(2 * step - 1)).alias("window")
    )
    retrieved = windows.withColumn("bands", signature(F.col("window"), bands)).select(
        "doc_id", "word", "window", F.explode(F.filter(known, lambda t: F.arrays_overlap(t["bands"], F.col("bands")))).alias("t")
    )
    share = F.size(F.array_intersect("t.shingles", "window")) / F.size(F.array_distinct("t.shingles"))
    certain = F.size(F.array_except("t.decisive", "window")) == 0
    found = retrieved.where(certain).select("doc_id", "t.license", "word", share.alias("containment")).where(F.col("containment") >= CONTAINED)
    best = F.max(F.struct("containment", (-F.col("word")).alias("back"))).alias("best")
    return found.groupBy("doc_id", "license").agg(best).select(
        "doc_id", "license", F.col("best.containment").alias("containment"), (-F.col("best.back")).alias("word")
    )


def _anchors(tokens: list[str]) -> list[str]:
    """Words of which a text with enough of the notice's shingles has at least one.

    A match may lack ``lost`` shingles; each shingle lies in one of the pairs of
    words taken here, and there is one pair more than can be lost.
    """
    lost = math.floor((len(tokens) - 1) * (1 - CONTAINED) + 1e-9)
    pairs = [tokens[k : k + 2] for k in range(0, len(tokens) - 1, 2)]
    pairs.sort(key=lambda pair: -max(map(len, pair)))
    return [max(pair, key=len) for pair in pairs[: lost + 1]]


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents."""
    return find_notices(table(spark, tables_dir, "documents"))
