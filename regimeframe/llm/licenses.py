"""License notices in texts, found by MinHash bands over windows and checked exactly.

Texts and notices are compared by their runs of five words; a shorter notice is one run of its
own length. Overlapping windows of a text are
reduced to a few band keys, each the smallest member under another order of the hashes. A window
that shares a key with a notice's window points to that notice, and the exact share of the
notice's runs at that place decides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Notices as they are commonly written, by SPDX identifier. Wordings that differ in a few words only
# between licenses are cut so short that the differing words break more than a fifth of their runs.
NOTICES = [
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    (
        "Apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
        "on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ),
    # All BSD licenses begin like this. The third clause, or its absence before the disclaimer, tells them apart.
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
    ),
    ("BSD-2-Clause", "with the distribution. This software is provided by"),
    ("BSD-3-Clause", "contributors may be used to endorse or promote"),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("MIT", "Licensed under the MIT License."),
    (
        "ISC",
        "for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission "
        "notice appear in all copies",
    ),
    ("0BSD", "with or without fee is hereby granted. The software is provided \"as is\""),
    (
        "Zlib",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable "
        "for any damages arising from the use of this software.",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    (
        "BSL-1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license",
    ),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v2.0"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at",
    ),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    *(
        (license, f"terms of the GNU {name} as published by the Free Software Foundation, either version {version} of the License")
        for license, name, version in [
            ("GPL-2.0", "General Public License", "2"),
            ("GPL-3.0", "General Public License", "3"),
            ("LGPL-2.0", "Library General Public License", "2"),
            ("LGPL-2.1", "Lesser General Public License", "2.1"),
            ("LGPL-3.0", "Lesser General Public License", "3"),
            ("AGPL-3.0", "Affero General Public License", "3"),
        ]
    ),
    ("GPL-2.0", "GNU General Public License version 2 as published by the Free Software Foundation"),
    ("GPL-3.0", "GNU General Public License version 3 as published by the Free Software Foundation"),
    ("GFDL-1.2", "GNU Free Documentation License, Version 1.2 or any later version"),
    ("GFDL-1.3", "GNU Free Documentation License, Version 1.3 or any later version"),
    *(
        (f"CC-BY{short}-{version}", f"licensed under a Creative Commons Attribution{name} {version} {scope} License")
        for short, name in [
            ("", ""), ("-SA", "-ShareAlike"), ("-ND", "-NoDerivatives"), ("-NC", "-NonCommercial"),
            ("-NC-SA", "-NonCommercial-ShareAlike"), ("-NC-ND", "-NonCommercial-NoDerivatives"),
        ]
        for version, scope in [("3.0", "Unported"), ("4.0", "International")]
    ),
    # Passages that only the full text of a long license has.
    ("GPL-2.0", "applies to most of the Free Software Foundation's software and to any other program whose authors commit to using it"),
    (
        "GPL-3.0",
        "By contrast, the GNU General Public License is intended to guarantee your freedom to share and change all versions of a "
        "program",
    ),
    (
        "LGPL-2.1",
        "This license, the Lesser General Public License, applies to some specially designated software packages--typically "
        "libraries--of the Free Software Foundation and other authors who decide to use it.",
    ),
    (
        "LGPL-3.0",
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU "
        "General Public License, supplemented by the additional permissions listed below.",
    ),
    (
        "AGPL-3.0",
        "is a free, copyleft license for software and other kinds of works, specifically designed to ensure cooperation with the "
        "community in the case of network server software",
    ),
    (
        "MPL-2.0",
        "means each individual or legal entity that creates, contributes to the creation of, or owns Covered Software",
    ),
    (
        "Apache-2.0",
        "\"License\" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1 through 9 "
        "of this document.",
    ),
    (
        "CC0-1.0",
        "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights (defined "
        "below) upon the creator and subsequent owner(s)",
    ),
    *(
        (license, f"SPDX-License-Identifier: {license}")
        for license in [
            "MIT", "ISC", "Zlib", "Unlicense", "0BSD", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "EPL-2.0", "MPL-2.0",
            "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0",
        ]
    ),
]
RUN_WORDS = 5
# Windows of long notices, in runs, and the step between two of them. A copied notice of at least
# WINDOW + STEP - 1 runs holds a whole window; shorter notices are looked up run by run.
WINDOW = 8
STEP = 4
# Orders of the hashes. Windows with a similarity of 0.8 share a key with probability 1 - 0.2 ** 6.
BANDS = [0, 0x5851F42D4C957F2D, -0x6B5FCA6AF2BD2190, 0x27BB2EE687B0B0FD, -0x1C80317FA3B1799D, 0x14057B7EF767814F]


def _word_hashes(text: Column) -> Column:
    """Hashes of a text's words: runs of letters and digits, in lower case."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def _longer(runs: Column | str, words: Column | str, length: int) -> Column:
    """Hashes of the runs of `length` words, from those with one word less. Runs past the end are cut off."""
    later = F.slice(words, length, F.greatest(F.size(words), F.lit(1)))
    return F.slice(F.zip_with(runs, later, lambda a, b: F.xxhash64(a, b)), 1, F.greatest(F.size(words) - length + 1, F.lit(0)))


def _with_runs(rows: DataFrame) -> DataFrame:
    """Add columns `runs_1` to `runs_5`: hashes of all runs of so many of the `words`, in order."""
    rows = rows.withColumn("runs_1", F.col("words"))
    return reduce(lambda found, k: found.withColumn(f"runs_{k}", _longer(f"runs_{k - 1}", "words", k)), range(2, RUN_WORDS + 1), rows)


def _run_keys(runs: str) -> Column:
    """Place and key of every single run."""
    return F.transform(runs, lambda run, at: F.struct(at.alias("at"), run.alias("key")))


def _window_keys(runs: str, step: int) -> Column:
    """Place and key of every band of every window, one window each `step` runs."""

    def band_keys(at: Column) -> Column:
        window = F.slice(runs, at + 1, WINDOW)
        lowest = (F.array_min(F.transform(window, lambda run, order=order: run.bitwiseXOR(F.lit(order)))) for order in BANDS)
        return F.array(*(F.struct(at.alias("at"), F.xxhash64(F.lit(band), low).alias("key")) for band, low in enumerate(lowest)))

    starts = F.sequence(F.lit(0), F.greatest(F.size(runs) - WINDOW, F.lit(0)), F.lit(step))
    return F.flatten(F.transform(starts, band_keys))


def notice_table(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """Columns `notice`, `license`, `length` (words of a run), `runs` (hashes), `long` and `keys` (place and key) of each notice."""
    rows = F.array(*(F.struct(F.lit(k).alias("notice"), F.lit(name).alias("license"), F.lit(text).alias("text")) for k, (name, text) in enumerate(notices)))
    table = spark.range(1).select(F.inline(rows)).withColumn("words", _word_hashes(F.col("text")))
    table = _with_runs(table).withColumn("length", F.least(F.size("words"), F.lit(RUN_WORDS)))
    table = table.withColumn("runs", F.coalesce(*(F.when(F.col("length") == k, F.col(f"runs_{k}")) for k in range(1, RUN_WORDS + 1))))
    table = table.withColumn("long", F.size("runs") >= WINDOW + STEP - 1)
    return table.select("notice", "license", "length", "runs", "long", F.when(F.col("long"), _window_keys("runs", 1)).otherwise(_run_keys("runs")).alias("keys"))


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, least_share: float = 0.8) -> DataFrame:
    """License notices in every whole text.

    `docs` needs `doc_id` and `text`; other columns are ignored. `notices` holds pairs of a license
    and a notice of at least one word, few enough to be shipped to every task. Returns one row for
    each document and notice found: `doc_id`, `license`, `notice` (its number), `share` (the largest
    share of the notice's runs of words at one place), `position` (of the first run of words
    there) and `places` (number of places). Texts without notices, null and empty texts have no
    rows; repeated rows count as one document.
    """
    table = notice_table(docs.sparkSession, notices)
    known: dict[tuple[int, bool], list[int]] = {}
    longest = 0
    for row in table.select("length", "long", "keys.key", F.size("runs").alias("n")).collect():
        known.setdefault((row.length, row.long), []).extend(row.key)
        longest = max(longest, row.n)

    def hits(length: int, long: bool) -> Column:
        keys = _window_keys(f"runs_{length}", STEP) if long else _run_keys(f"runs_{length}")
        return F.filter(keys, lambda k: k["key"].isin(list(set(known[length, long]))))

    runs = _with_runs(docs.select("doc_id", _word_hashes(F.col("text")).alias("words")))
    found = runs.select("doc_id", F.col(f"runs_{RUN_WORDS}").alias("runs"), F.concat(*(hits(*kind) for kind in sorted(known))).alias("hits"))
    near = F.slice("runs", F.greatest(F.col("hit.at") - longest, F.lit(0)) + 1, 2 * longest + WINDOW)
    places = (
        # An outer explode, because a filter on the hits would be pushed below the runs and compute them anew.
        found.select("doc_id", "runs", F.explode_outer("hits").alias("hit"))
        .where("hit is not null")
        .select("doc_id", near.alias("near"), F.greatest(F.col("hit.at") - longest, F.lit(0)).alias("from"), "hit.at", "hit.key")
    )
    keys = table.select("notice", "license", "length", F.array_distinct("runs").alias("members"), F.size("runs").alias("n"), F.inline("keys").alias("notice_at", "key"))
    start = F.greatest(F.col("at") - F.col("notice_at"), F.lit(0))
    here = F.slice("near", start - F.col("from") + 1, F.col("n"))
    # A notice shorter than a run of five words is found whole or not at all.
    share = F.when(F.col("length") < RUN_WORDS, F.lit(1.0)).otherwise(F.size(F.array_intersect("members", here)) / F.size("members"))
    return (
        places.join(F.broadcast(keys), "key")
        .select("doc_id", "license", "notice", start.alias("position"), share.alias("share"))
        .where(F.col("share") >= least_share)
        .groupBy("doc_id", "license", "notice")
        .agg(F.max("share").alias("share"), F.max_by("position", F.struct("share", -F.col("position"))).alias("position"), F.count_distinct("position").alias("places"))
    )
