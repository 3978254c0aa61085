"""Says under which licence each file of a tree is, from its own notices or a licence file above it.

Lines and paragraphs that speak of a licence are compared with templates, by the cosine of their
TF-IDF vectors. A file without a notice inherits from the licence file in the nearest directory
above it. Everything runs as DataFrame expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import stored

#: Notices by which licences are told apart, with their SPDX identifiers.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work under the CC0 1.0 license."),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0."),
    ("ISC", "ISC License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:'),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
for _part, _name in {"BY": "Attribution", "BY-NC": "Attribution-NonCommercial", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                     "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    TEMPLATES += [(f"CC-{_part}-4.0", x) for x in (
        f"Licensed under CC {_part} 4.0.", f"This work is licensed under a Creative Commons {_name} 4.0 International License.",
        f"Creative Commons {_name} 4.0 International Public License")]
for _license, _name, _version, _date in [
        ("GPL-1.0", "General", "1", "February 1989"), ("GPL-2.0", "General", "2", "June 1991"), ("GPL-3.0", "General", "3", "29 June 2007"),
        ("LGPL-2.0", "Library General", "2", "June 1991"), ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
        ("LGPL-3.0", "Lesser General", "3", "29 June 2007"), ("AGPL-3.0", "Affero General", "3", "19 November 2007")]:
    _terms = f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {_name} Public License"
    TEMPLATES += [(_license, x) for x in (
        f"This work is licensed under the GNU {_name} Public License, version {_version}.", f"GNU {_name} Public License Version {_version}, {_date}",
        f"{_terms}, either version {_version} of the License, or any later version.", f"{_terms} version {_version} as published by the Free Software Foundation.",
        f"{_terms} as published by the Free Software Foundation, either version {_version} of the License, or (at your option) any later version.")]
#: Every template has one of these, and only lines and paragraphs that have one are compared.
CUES = "(?i)licen[cs]e|permission is hereby|permission to use|redistribution and use|unencumbered software|cc0 1.0 universal"
#: The licence, or expression of several, that a file names by identifier.
_ID = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.+:-]*[A-Za-z0-9+])?\)*"
IDENTIFIERS = rf"SPDX-License-Identifier:[ \t]*({_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_ID})*)"
#: BSD licences open alike; these clauses tell the longer ones from BSD-2-Clause.
ENDORSING = r"(?i)to[^a-z]+endorse[^a-z]+or[^a-z]+promote"
ADVERTISING = r"(?i)advertising[^a-z]+materials[^a-z]+mentioning"
#: Names of files whose licence holds for their directory and those below it.
LICENSE_FILES = r"(?i)(^|/)(un)?(licen[cs]e|copying)[^/]*$"
#: Those of them that hold even if their text isn't recognised: not sources such as license_test.go.
SURE_LICENSE_FILES = (r"(?i)(^|/)(un)?(licen[cs]es?|copying)([-_. ][^/]*)?(?<!\.(c|cc|cpp|cs|css|go|h|hpp|java|js|json|jsx|kt|php|pl|py|rb|rs|scala|sh|sql|swift|ts|tsx|vue|xml|ya?ml))$")
#: A vector as terms: words, and numbers with their points.
TERMS = r"[a-z]+|[0-9]+(?:\\.[0-9]+)*"


def _vectors(notices: DataFrame, held: DataFrame, total: int) -> DataFrame:
    """(notice, term, weight) with weights of length 1 for each notice of `notices` (notice: a key, text).

    Repeated rows multiply all of a notice's weights, which its length takes back.
    """
    terms = (notices.select("notice", F.explode(F.expr(f"regexp_extract_all(lower(text), '{TERMS}', 0)")).alias("term"))
             .groupBy("notice", "term").agg(F.count("*").alias("times")))
    rated = terms.join(F.broadcast(held), "term", "left").select(
        "notice", "term", (F.col("times") * (1 + F.log((1 + F.lit(total)) / (1 + F.coalesce("held", F.lit(0)))))).alias("weight"))
    lengths = rated.groupBy("notice").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    return rated.join(lengths, "notice").select("notice", "term", (F.col("weight") / F.col("length")).alias("weight"))


def file_licenses(files: DataFrame, *, threshold: float = 0.6) -> DataFrame:
    """(path, license, similarity, found_in) for every row of `files` (path, text) that has a path.

    license is an SPDX identifier, or null if neither the file nor the nearest licence file above it has a
    notice that reaches `threshold`. An SPDX-License-Identifier line counts as it stands, also with an
    expression of several licences. found_in is the path of the file that has the notice, or of a
    licence file that holds but isn't recognised. A file's
    most similar notice counts; ties go to the first identifier. Of several licence files in a
    directory, the first by path that has a notice counts. Terms that no template has weigh most.

    Null and blank texts have no notice. Rows with the same path count as one file and repeat its
    result; other columns are ignored; an empty table gives an empty result.
    """
    spark = files.sparkSession
    templates = spark.createDataFrame(TEMPLATES, "license string, notice string")
    words = (templates.select("notice", F.explode(F.array_distinct(F.expr(f"regexp_extract_all(lower(notice), '{TERMS}', 0)"))).alias("term"))
             .groupBy("term").agg(F.count("*").alias("held")))
    # A notice has to name the version of a template, as versions of a licence read alike.
    versions = templates.select(F.col("notice").alias("template"), F.expr("size(array_distinct(regexp_extract_all(notice, '[0-9]+(?:\\\\.[0-9]+)*', 0)))").alias("numbers"))
    known = _vectors(templates.withColumn("text", F.col("notice")), words, len(TEMPLATES)).join(templates, "notice").select(F.col("notice").alias("template"), "license", "term", F.col("weight").alias("other")).join(versions, "template")

    parts = F.concat(F.split("text", r"[\r\n]+"), F.split("text", r"\r?\n[^\p{L}\p{N}\r\n]*\r?\n"))
    found = (files.where("path IS NOT NULL").where(F.col("text").rlike(CUES))
             .select("path", F.col("text").rlike(ENDORSING).alias("endorsing"), F.col("text").rlike(ADVERTISING).alias("advertising"), F.explode(F.array_distinct(F.filter(parts, lambda x: x.rlike(CUES)))).alias("text")).withColumn("notice", F.xxhash64("text")))
    notices = stored(found.select("path", "notice", "endorsing", "advertising").distinct(), "notices")
    cosine = (_vectors(found, words, len(TEMPLATES)).join(F.broadcast(known), "term")
              .groupBy("notice", "template", "license", "numbers")
              .agg(F.sum(F.col("weight") * F.col("other")).alias("similarity"), F.count_if(F.col("term").rlike("^[0-9]")).alias("named")).where("named = numbers"))
    best = F.min(F.struct((-F.round("similarity", 9)).alias("unlike"), "license")).alias("best")
    judged = cosine.where(F.col("similarity") >= threshold).groupBy("notice").agg(best)
    longer = F.when(F.col("best.license") != "BSD-2-Clause", F.col("best.license")).when(F.col("advertising"), "BSD-4-Clause").when(F.col("endorsing"), "BSD-3-Clause").otherwise("BSD-2-Clause")
    read = notices.join(judged, "notice").select("path", F.struct("best.unlike", longer.alias("license")).alias("best"))
    named = (files.where("path IS NOT NULL").select("path", F.explode(F.regexp_extract_all("text", F.lit(IDENTIFIERS), F.lit(1))).alias("license"))
             .select("path", F.struct(F.lit(-1.0).alias("unlike"), "license").alias("best")))
    own = stored(read.unionByName(named).groupBy("path").agg(F.min("best").alias("best"))
                 .select("path", "best.license", (-F.col("best.unlike")).alias("similarity")), "own-licenses")

    folder = F.regexp_replace("path", "/?[^/]*$", "")
    unread = files.where(F.col("path").rlike(SURE_LICENSE_FILES)).select("path", F.lit(None).cast("string").alias("license"), F.lit(None).cast("double").alias("similarity"))
    kept = (own.where(F.col("path").rlike(LICENSE_FILES)).unionByName(unread).groupBy(folder.alias("above"))
            .agg(F.min(F.struct(F.col("license").isNull().alias("unread"), "path", "license", "similarity")).alias("x"))
            .select("above", F.struct("x.path", "x.license", "x.similarity").alias("above_it")))
    above = F.expr("transform(sequence(0, size(split(folder, '/'))), k -> struct(k AS depth, array_join(slice(split(folder, '/'), 1, k), '/') AS above))")
    inherited = (files.where("path IS NOT NULL").select(folder.alias("folder")).distinct().select("folder", F.explode(above).alias("x")).select("folder", "x.*")
                 .join(kept, "above").groupBy("folder").agg(F.max_by("above_it", "depth").alias("above_it")))
    return (files.where("path IS NOT NULL").select("path", folder.alias("folder"))
            .join(own.select("path", F.struct("path", "license", "similarity").alias("own")), "path", "left").join(inherited, "folder", "left")
            .select("path", F.coalesce("own", "above_it").alias("x"))
            .select("path", "x.license", "x.similarity", F.col("x.path").alias("found_in")))
