"""The licence of every page, from its own notice or the nearest folder above.

Whole pages are compared with licence texts, and lines that speak of a licence,
alone and with their neighbours, with known notices, by the cosine of their
TF-IDF vectors. A page that is the index of a folder or is named like a
licence file speaks for its folder; a page without a notice of its own gets
the licence of the nearest folder above it that has one.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.tables import stored
from shelfcast.sources.tables import table_path

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_GNU = {
    "GPL": ("General Public", ("1", "2", "3")),
    "LGPL": ("Lesser General Public", ("2.1", "3")),
    "AGPL": ("Affero General Public", ("3",)),
    "GFDL": ("Free Documentation", ("1.1", "1.2", "1.3")),
}
_NAMED = {
    "Apache": ("Apache", ("1.0", "1.1", "2.0")),
    "MPL": ("Mozilla Public", ("1.0", "1.1", "2.0")),
    "EPL": ("Eclipse Public", ("1.0", "2.0")),
    "EUPL": ("European Union Public", ("1.1", "1.2")),
    "CDDL": ("Common Development and Distribution", ("1.0", "1.1")),
}


def _known_notices() -> tuple[tuple[str, str, str], ...]:
    """Licences, the terms that name each, and notices as they word them. A text
    without the naming terms speaks of another licence, however alike."""
    found = [
        ("BSD-2-Clause", "bsd 2", "Released under the BSD 2-Clause License"),
        ("BSD-2-Clause", "simplified bsd", "Released under the Simplified BSD License"),
        ("BSD-3-Clause", "bsd 3", "Released under the BSD 3-Clause License"),
        ("BSD-3-Clause", "new bsd", "Released under the New BSD License"),
        ("BSD-3-Clause", "redistribution source binary", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
        ("CC0-1.0", "cc0", "Released under CC0 1.0"),
        ("CC0-1.0", "cc0 universal", "Licensed under the Creative Commons CC0 1.0 Universal Public Domain Dedication"),
        ("ISC", "isc", "Released under the ISC License"),
        ("ISC", "permission use copy", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
        ("LGPL-2.0", "library general public 2", "Licensed under the GNU Library General Public License, version 2"),
        ("MIT", "mit", "Released under the MIT License"),
        ("MIT", "permission free charge", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
        ("Unlicense", "unlicense", "Released under the Unlicense"),
    ]
    for code, name in _CREATIVE_COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            names = {name, name.replace("NoDerivatives", "NoDerivs")}
            found.append((f"CC-{code}-{version}", f"cc {code} {version}", f"Licensed under CC {code} {version}"))
            for name_then in sorted(names):
                kind = "International" if version == "4.0" else "Unported" if version == "3.0" else "Generic"
                found.append((f"CC-{code}-{version}", f"{name_then} {version}", f"Licensed under a Creative Commons {name_then} {version} {kind} License"))
    for short, (name, versions) in _GNU.items():
        for version in versions:
            licence = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
            for number in {version, licence.rpartition("-")[2]}:
                found.append((licence, f"{name} {number}", f"This work is licensed under the GNU {name} License, version {number}"))
                found.append((licence, f"{short} {number}", f"Licensed under the GNU {short} {number}"))
                found.append((licence, f"{short}v{number}", f"Licensed under the {short}v{number}"))
            terms = "under the terms of the GNU {} License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version"
            found.append((licence, f"{name} {version}", terms.format(name, version)))
    for short, (name, versions) in _NAMED.items():
        for version in versions:
            for number in {version, version.removesuffix(".0")}:
                found.append((f"{short}-{version}", f"{name} {number}", f"Licensed under the {name} License, Version {number}"))
                if short != name:
                    found.append((f"{short}-{version}", f"{short} {number}", f"Licensed under the {short} {number}"))
    return tuple(sorted(found))


def _licence_texts() -> tuple[tuple[str, str, str], ...]:
    """Whole licence texts, in the form of the notices."""
    folder = resources.files("shelfcast.llm") / "licence_texts"
    texts = {file.name.removesuffix(".txt"): file.read_text(encoding="utf-8") for file in folder.iterdir() if file.name.endswith(".txt")}
    # But for its name and a section, the Affero licence has the words of the GPL.
    texts["AGPL-3.0"] = re.sub(r"(?i)(?<!affero )(general public)", r"Affero \1", texts["GPL-3.0"])
    return tuple((licence, "", text) for licence, text in sorted(texts.items()))


NOTICES = _known_notices()
SPEAKS_OF_LICENCE = r"(?i)licen[cs]e|copyright|permission is hereby|redistribution and use"
LICENCE_FILE = r"(?i)/(licen[cs]e|copying)[^/]*$"
LEAST_COSINE = 0.5
# Long English texts have much in common; a licence file has nearly all.
LEAST_TEXT_COSINE = 0.95


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?=\P{N}|$)"), lambda w: w != "")


def _closest(parts: DataFrame, notices: tuple[tuple[str, str, str], ...], least: float) -> DataFrame:
    """``page_id`` and ``best`` (``cosine``, ``licence``): the best match among
    the rows of ``parts`` (``page_id``, ``part``, ``text``), if it is good enough.

    Terms weigh more the fewer notices have them; one that no notice has weighs
    as much as the rarest that one has."""
    rows = parts.sparkSession.createDataFrame([(n, *notice) for n, notice in enumerate(notices)], "notice int, licence string, names string, text string")
    rarity = lambda uses: F.log((1.0 + len(notices)) / (1.0 + uses)) + 1.0
    names = F.array_distinct(_terms(F.col("names")))
    words = rows.select("notice", "licence", names.alias("names"), F.explode(_terms(F.col("text"))).alias("term")).groupBy("notice", "licence", "names", "term").agg(F.count("*").alias("uses"))
    weight = rarity(F.count("*").over(Window.partitionBy("term")))
    known = words.withColumn("weight", weight).withColumn("value", F.col("uses") * F.col("weight"))
    length = F.sqrt(F.sum(F.col("value") * F.col("value")).over(Window.partitionBy("notice")))
    known = known.withColumn("value", F.col("value") / length).withColumn("named", F.array_contains("names", F.col("term")).cast("int")).withColumn("needs", F.size("names"))
    by_term = known.groupBy("term").agg(F.first("weight").alias("weight"), F.collect_list(F.struct("notice", "licence", "value", "named", "needs")).alias("notices"))

    terms = parts.select("page_id", "part", F.explode(_terms(F.col("text"))).alias("term")).groupBy("page_id", "part", "term").agg(F.count("*").alias("uses"))
    # The notices are a fixed table of a few thousand terms.
    weighed = terms.join(F.broadcast(by_term), "term", "left").withColumn("own", F.col("uses") * F.coalesce("weight", rarity(F.lit(1))))
    size = F.sqrt(F.sum(F.col("own") * F.col("own")).over(Window.partitionBy("page_id", "part")))
    products = weighed.withColumn("own", F.col("own") / size).select("page_id", "part", "own", F.explode("notices").alias("notice"))
    cosines = products.groupBy("page_id", "part", "notice.notice", "notice.licence", "notice.needs").agg(
        F.sum(F.col("own") * F.col("notice.value")).alias("cosine"), F.sum("notice.named").alias("named")
    )
    good = cosines.where((F.col("cosine") >= least) & (F.col("named") == F.col("needs")))
    return good.groupBy("page_id").agg(F.max(F.struct("cosine", "licence")).alias("best"))


def matched_notices(pages: DataFrame) -> DataFrame:
    """``page_id``, ``licence`` and ``cosine`` of the pages whose ``text`` is a
    licence or has a notice of one. A whole licence text counts before the
    notices in it, which can name other licences."""
    speaking = pages.where(F.col("text").rlike(SPEAKS_OF_LICENCE))
    lines = F.filter(F.split("text", "\n"), lambda line: F.trim(line) != "")
    # A notice can be wrapped over several lines or broken by a link.
    around = lambda at: F.array(*[F.array_join(F.slice("lines", F.greatest(at + 1 - before, F.lit(1)), n), " ") for before, n in ((0, 1), (0, 2), (0, 3), (1, 4))])
    parts = F.flatten(F.transform("lines", lambda line, at: F.when(line.rlike(SPEAKS_OF_LICENCE), around(at)).otherwise(F.array().cast("array<string>"))))
    notices = _closest(speaking.select("page_id", lines.alias("lines")).select("page_id", F.posexplode(parts).alias("part", "text")), NOTICES, LEAST_COSINE)
    texts = _closest(speaking.select("page_id", F.lit(0).alias("part"), "text"), _licence_texts(), LEAST_TEXT_COSINE)
    both = notices.join(texts.withColumnRenamed("best", "whole"), "page_id", "full").select("page_id", F.coalesce("whole", "best").alias("best"))
    return both.select("page_id", "best.licence", "best.cosine")


def location(url: Column) -> Column:
    """Host and path of a URL, without scheme, query and fragment."""
    plain = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://|[?#].*$", "")
    return F.when(plain.contains("/"), plain).otherwise(F.concat(plain, F.lit("/")))


def page_licences(pages: DataFrame) -> DataFrame:
    """``page_id``, ``licence``, ``cosine`` and ``licence_from`` of every row of
    ``pages`` (``page_id``, ``url``, ``text``).

    ``licence_from`` is the page's own location for a notice of its own, the
    folder for an inherited licence, and NULL like the licence if there is
    none. If several pages speak for a folder, the best match counts, of equal
    ones the licence last by name. NULL texts have no notice; a NULL URL is a
    folder of its own name. ``page_id`` must identify a page.
    """
    placed = pages.select("page_id", location(F.col("url")).alias("location"))
    placed = placed.withColumn("folder", F.regexp_extract("location", "^(.*/)", 1))
    placed = stored(placed.join(matched_notices(pages), "page_id", "left"))
    speaks = F.col("location").endswith("/") | F.col("location").rlike(LICENCE_FILE)
    folders = placed.where(F.col("licence").isNotNull() & speaks).groupBy("folder").agg(F.max(F.struct("cosine", "licence")).alias("best"))

    # Each folder asks once for all its pages.
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/")))
    asking = placed.where("licence is null").select("folder").distinct().select(F.col("folder").alias("below"), F.explode(above).alias("folder"))
    nearest = asking.join(folders, "folder").groupBy("below").agg(F.max_by(F.struct("folder", "best"), F.length("folder")).alias("from"))
    joined = placed.join(nearest, F.when(F.col("licence").isNull(), F.col("folder")) == F.col("below"), "left")
    return joined.select(
        "page_id",
        F.coalesce("licence", "from.best.licence").alias("licence"),
        F.coalesce("cosine", "from.best.cosine").alias("cosine"),
        F.when(F.col("licence").isNotNull(), F.col("location")).otherwise(F.col("from.folder")).alias("licence_from"),
    )


def licences_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence of every crawled page; tags end a line."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    return page_licences(pages.select("page_id", "url", F.regexp_replace("html", r"<[^>]*>", "\n").alias("text")))
