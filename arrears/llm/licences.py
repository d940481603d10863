"""Licence notices in texts, by word bigrams shared with known notices.

Each line and each paragraph is normalised to lower-case words and compared
with licence templates by the Dice coefficient of their word bigrams: twice the
distinct bigrams in common over both numbers of bigrams. A coefficient of t
needs sizes within a factor of t / (2 - t), so each template is listed under the
sizes it can match, and a segment meets only the templates under its own size.
A notice inside a longer line or paragraph is found by stretches as long as a
template that begin with one of its bigrams; long lines are first cut into
overlapping pieces, and only pieces with a word of some notice are searched. Titles
such as "MIT License" count only as a line or paragraph of their own. Licences of one family have nearly
the same notices, so a match also needs the template's numbers and no word, such
as "lesser", that names another member. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_DICE = 0.8
GNU_NOTICE = ("This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} as published "
              "by the Free Software Foundation, either version {2} of the License, or (at your option) any later version.")
GNU = (("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"),
       ("LGPL-2.0", "Library General Public License", "2"), ("LGPL-2.1", "Lesser General Public License", "2.1"),
       ("LGPL-3.0", "Lesser General Public License", "3"), ("AGPL-3.0", "Affero General Public License", "3"))
CREATIVE_COMMONS = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                    ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
# Words and pairs of words that tell the members of a family apart.
MEMBERS = ("lesser", "library general", "affero", "sharealike", "noncommercial", "noderivatives", "noderivs", "sa", "nc", "nd")
# Licences by the identifiers that SPDX lines use.
SPDX = ("0BSD", "AGPL-3.0", "Apache-2.0", "Artistic-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC0-1.0", "EPL-2.0",
        "EUPL-1.2", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0", "Unlicense", "WTFPL", "Zlib")
SPDX_ENDINGS = ("", "-only", "-or-later")
# Headings of licence texts, and lines that name a licence without saying more.
TITLES = (
    ("MIT", "MIT License"), ("MIT", "The MIT License"), ("MIT", "The MIT License (MIT)"), ("ISC", "ISC License"),
    ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"), ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"), ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-2.0", "GNU General Public License v2.0"), ("GPL-3.0", "GNU General Public License v3.0"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"), ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("BSL-1.0", "Boost Software License 1.0"), ("EPL-2.0", "Eclipse Public License - v 2.0"), ("Unlicense", "The Unlicense"))
# Notices by which works name their licence, and first paragraphs of short licences.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
            "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    *((name, f"This work is licensed under the GNU {title}, version {version}.") for name, title, version in GNU),
    *((name, f"Licensed under the GNU {title} v{version}.") for name, title, version in GNU),
    *((name, GNU_NOTICE.format(work, title, version)) for name, title, version in GNU for work in ("program", "library")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("ISC", "Licensed under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD", "Licensed under the BSD License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:"),
    *((f"CC-{name}-{version}", f"Licensed under CC {name} {version}.")
      for name, _ in CREATIVE_COMMONS for version in ("3.0", "4.0")),
    *((f"CC-{name}-{version}", f"This work is licensed under a Creative Commons {title} {version} {scope} License.")
      for name, title in CREATIVE_COMMONS for version, scope in (("3.0", "Unported"), ("4.0", "International"))),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
                "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, "
                "execute, and transmit the Software"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "Licensed under the Eclipse Public License 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *((f"{kind}-{version}.0", text.format(f"{kind}{spelt}{version}")) for kind, version in (("GPL", 2), ("GPL", 3), ("LGPL", 3), ("AGPL", 3))
      for spelt in ("v", " v", "-") for text in ("Licensed under {}.", "Licensed under the {}.", "Released under the {} license.")),
    *((name, f"SPDX-License-Identifier: {name}{ending}") for name in SPDX for ending in SPDX_ENDINGS if "GPL" in name or not ending),
    ("all-rights-reserved", "All rights reserved."),
)
# Pieces in which long lines are searched, in words: first large ones, then small.
PIECES = (4_096, 32)


def normalised(text: Column) -> Column:
    """Lower-case words of letters and digits, one space apart; line ends stay."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")


def word_bigrams(words: Column) -> Column:
    """Distinct pairs of neighbouring words."""
    pairs = F.zip_with(words, F.slice(words, 2, 1 << 30), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.array_compact(pairs))  # the last word has no neighbour


def template_table(spark: SparkSession, templates=TEMPLATES, titles=TITLES) -> DataFrame:
    """Templates with their bigrams, the number of these, and the words that a match must and must not have."""
    words = F.split(F.trim(normalised(F.col("template"))), " ")
    members, terms = F.array(*map(F.lit, MEMBERS)), F.concat("words", word_bigrams(F.col("words")))
    rows = [(*t, False) for t in templates] + [(*t, True) for t in titles]
    return spark.createDataFrame(rows, "licence string, template string, title boolean").withColumn("words", words).select(
        "licence", "title", word_bigrams(F.col("words")).alias("known"), (F.size("words") - 1).alias("n"),
        F.array_union(F.filter("words", lambda w: w.rlike("[0-9]")), F.array_intersect(terms, members)).alias("needed"),
        F.array_except(members, terms).alias("barred"))


def telling_words(table: DataFrame, ratio: float) -> str:
    """A pattern of words of which every match has one.

    A match shares at least ``ratio`` of a template's bigrams, so the words are
    chosen, long ones first, until fewer bigrams than that are left without any.
    """
    chosen: set[str] = set()
    for row in table.select("known", "n").collect():
        left = [b.split(" ") for b in row.known if not chosen & set(b.split(" "))]
        while left and len(left) >= ratio * row.n - 1e-9:
            chosen.add(max((w for b in left for w in b), key=len))
            left = [b for b in left if not chosen & set(b)]
    return rf"(?<![a-z0-9])(?:{'|'.join(sorted(chosen))})(?![a-z0-9])"


def pieces(words: Column, size: int, overlap: int) -> Column:
    """The words cut into pieces of ``size``, each with the ``overlap`` words that follow it."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - 1, F.lit(1)), F.lit(size))
    return F.transform(starts, lambda i: F.slice(words, i, size + overlap))


def find_licences(documents: DataFrame, templates=TEMPLATES, titles=TITLES, least_dice: float = LEAST_DICE, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """(doc_id, licence, dice, segment): each document's licences, with the best matching line, paragraph or
    stretch of one, normalised.

    Documents without a notice, and null or empty texts, have no row. Of equal
    matches the first segment in code point order stands. Repeated doc_ids are
    taken together; other columns are ignored.
    """
    ratio = least_dice / (2 - least_dice)
    table = template_table(documents.sparkSession, templates, titles)
    longest, telling = table.agg(F.max("n")).first()[0], telling_words(table, ratio)
    plain = documents.where(F.lower(F.col(text)).rlike(telling)).select(
        F.col(doc_id).alias("doc_id"), normalised(F.col(text)).alias("plain"))
    paragraphs = F.transform(F.filter(F.split("plain", r"\n *\n"), lambda p: p.contains("\n")), lambda p: F.translate(p, "\n", " "))
    segments = plain.select("doc_id", F.explode(F.concat(F.split("plain", "\n"), paragraphs)).alias("segment")) \
        .where(F.col("segment").rlike(telling)) \
        .select("doc_id", F.split(F.trim(F.regexp_replace("segment", "  +", " ")), " ").alias("words"))

    sized = table.withColumn("size", F.explode(F.sequence(
        F.ceil(F.col("n") * ratio - 1e-9).cast("int"), F.floor(F.col("n") / ratio + 1e-9).cast("int"))))
    whole = segments.withColumn("size", F.size("words") - 1).join(F.broadcast(sized), "size")
    # The best stretch begins with a shared bigram: any other could begin later and lose nothing.
    starts = table.where("not title").withColumn("bigram", F.explode("known"))
    near = segments.where(F.size("words") > 1)
    for size in PIECES:
        near = near.select("doc_id", F.explode(pieces(F.col("words"), size, longest)).alias("words")) \
            .where(F.array_join("words", " ").rlike(telling))
    stretches = near.select("doc_id", F.explode(F.transform(
        F.sequence(F.lit(1), F.least(F.size("words") - 1, F.lit(PIECES[-1]))), lambda i: F.slice("words", i, longest + 1))).alias("words")) \
        .where(F.size("words") > 1) \
        .withColumn("bigram", F.concat_ws(" ", F.slice("words", 1, 2))).join(F.broadcast(starts), "bigram") \
        .withColumn("words", F.slice("words", F.lit(1), F.col("n") + 1)).where(F.array_join("words", " ").rlike(telling)) \
        .withColumn("size", F.size("words") - 1)

    columns = ["doc_id", "licence", "words", "size", "known", "n", "needed", "barred"]
    dice = 2 * F.size(F.array_intersect(word_bigrams(F.col("words")), "known")) / (F.col("size") + F.col("n"))
    terms = F.concat("words", word_bigrams(F.col("words")))
    return whole.select(*columns).union(stretches.select(*columns)).withColumn("dice", dice).where(F.col("dice") >= least_dice) \
        .where((F.size(F.array_except("needed", terms)) == 0) & ~F.arrays_overlap("barred", terms)) \
        .withColumn("segment", F.array_join("words", " ")) \
        .groupBy("doc_id", "licence").agg(F.max("dice").alias("dice"), F.min_by(
            "segment", F.struct(-F.col("dice"), "segment")).alias("segment"))
