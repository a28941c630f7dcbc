"""Licences of files, from their own notices or the nearest directory above.

Lines of a file, alone and joined with those after them, are compared with file
headers, titles and opening sentences of licences by the cosine of their TF-IDF
vectors; the weights come from all files. A file without a notice of its own
takes the licence of the nearest directory above it that holds a licence file
(``LICENSE``, ``COPYING`` and the like).
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.arrow import map_texts
from lakeloom.llm.storage import stored

_GNU_HEADER = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {}"
    "General Public License as published by the Free Software Foundation, either version {} of the License, "
    "or (at your option) any later version."
)
_GNU_ONLY = (
    "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}"
    "General Public License version {} as published by the Free Software Foundation."
)

# Usual notices by SPDX licence identifier. A licence's full text is known by its title or first sentence.
NOTICES = {
    "MIT": ["Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Apache License Version 2.0, January 2004"],
    "GPL-3.0-only": [
        "This work is licensed under the GNU General Public License, version 3.",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        _GNU_ONLY.format("program", "", "3"),
    ],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License Version 2.0",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0."],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0."],
    "CC-BY-NC-ND-4.0": ["Licensed under CC BY-NC-ND 4.0."],
    "CC-BY-3.0": ["Licensed under CC BY 3.0."],
    "GPL-2.0-only": [
        "This work is licensed under the GNU General Public License, version 2.",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991", _GNU_ONLY.format("program", "", "2"),
    ],
    "LGPL-2.1-only": ["GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999", _GNU_ONLY.format("library", "Lesser ", "2.1")],
    "LGPL-3.0-only": ["GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007", _GNU_ONLY.format("library", "Lesser ", "3")],
    "AGPL-3.0-only": ["GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007", _GNU_ONLY.format("program", "Affero ", "3")],
    "GPL-2.0-or-later": [_GNU_HEADER.format("program", "", "2")],
    "GPL-3.0-or-later": [_GNU_HEADER.format("program", "", "3")],
    "LGPL-2.1-or-later": [_GNU_HEADER.format("library", "Lesser ", "2.1")],
    "LGPL-3.0-or-later": [_GNU_HEADER.format("library", "Lesser ", "3")],
    "AGPL-3.0-or-later": [_GNU_HEADER.format("program", "Affero ", "3")],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "GPL-1.0-only": ["GNU GENERAL PUBLIC LICENSE Version 1, February 1989"],
    "LGPL-2.0-only": ["GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "GPL-1.0-or-later": [_GNU_HEADER.format("program", "", "1")],
    "LGPL-2.0-or-later": [_GNU_HEADER.format("library", "Library ", "2")],
    "MPL-1.1": ["Mozilla Public License Version 1.1"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "EPL-2.0": ["Eclipse Public License - v 2.0"],
    "BSL-1.0": ["Boost Software License - Version 1.0 - August 17th, 2003"],
}
# The two BSD licences begin alike; only the longer one forbids the use of names.
_BSD_CONDITIONS = re.compile(r"(?i)redistributions\W+in\W+binary\W+form\W+must\W+reproduce")
_BSD_NAMES = re.compile(r"(?i)endorse\W+or\W+promote")
# Words of files that state terms, known or not.
TERMS = r"(?i)licen[cs]|lizenz|copyright|\u00a9|permission|permitted|all rights|public domain"
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-][a-z0-9.-]*)?$"
# Words that tell a licence from its variants, or a notice from its denial.
VARIANTS = frozenset(["nc", "nd", "sa", "lesser", "affero", "not"])
_WORD = re.compile(r"\w+")


def terms(line: str) -> frozenset[str]:
    return frozenset(_WORD.findall(line.lower()))


def version(words: frozenset[str]) -> frozenset[str]:
    """The single digits among ``words``, also after a ``v``."""
    return frozenset(w[-1] for w in words if re.fullmatch("v?[0-9]", w))


class NoticeIndex:
    """Notices as sparse vectors, found by their words."""

    def __init__(self, files: int, files_with: dict[str, int], least: float):
        self.least = least
        self.rare = math.log(1 + files) + 1  # weight of words that no notice has
        self.notices = [(name, terms(text)) for name, texts in NOTICES.items() for text in texts]
        words = frozenset().union(*(t for _, t in self.notices))
        self.weights = {w: math.log((1 + files) / (1 + files_with.get(w, 0))) + 1 for w in words}
        self.found_by = defaultdict(list)
        for i, (_, known) in enumerate(self.notices):
            for word in known:
                self.found_by[word].append(i)
        self.longest = 2 * max(len(known) for _, known in self.notices)
        self.marks = [(known & VARIANTS, version(known)) for _, known in self.notices]
        self.norms = [math.sqrt(sum(self.weights[w] ** 2 for w in known)) for _, known in self.notices]

    def best(self, text: str) -> tuple[str | None, float]:
        """The licence whose notice is most like lines of the text, and their cosine.

        Equal cosines go to the licence that ``NOTICES`` lists first.
        """
        top, open_windows = (0.0, 0), []
        for line in text.splitlines():
            words = terms(line)
            if not words:
                continue
            # Other words weigh the most, so with fewer known ones no cosine can reach the least.
            if len(words & self.weights.keys()) < self.least**2 * len(words):
                open_windows = []
                continue
            joined = {words, *(w | words for w in open_windows)}
            open_windows = [w for w in joined if len(w) <= self.longest]
            top = max([top, *(self.likeness(w) for w in open_windows)])
        name = self.notices[-top[1]][0] if top[0] >= self.least else None
        if name == "BSD-3-Clause" and _BSD_CONDITIONS.search(text) and not _BSD_NAMES.search(text):
            name = "BSD-2-Clause"
        return name, top[0]

    def likeness(self, words: frozenset[str]) -> tuple[float, int]:
        """The best cosine of a notice with ``words``, and the notice's negative number.

        Only notices of the same variant and version count.
        """
        known = words & self.weights.keys()
        shared = defaultdict(float)
        for word in known:
            for i in self.found_by[word]:
                shared[i] += self.weights[word] ** 2
        norm = math.sqrt(sum(self.weights[w] ** 2 for w in known) + (len(words) - len(known)) * self.rare**2)
        variant, digits = words & VARIANTS, version(words)
        fitting = (i for i in shared if self.marks[i][0] == variant and self.marks[i][1] <= digits)
        return max(((round(shared[i] / norm / self.norms[i], 12), -i) for i in fitting), default=(0.0, 0))


def scan_licenses(
    files: DataFrame, path_col: str = "path", text_col: str = "text", least: float = 0.8
) -> DataFrame:
    """``(path_col, license, likeness, inherited_from)`` for every row of ``files``.

    ``likeness`` is the cosine of the best lines. ``inherited_from`` is the directory
    whose licence file decides (empty for the top), null for a licence of the
    file's own. Without either, and for null paths without a notice, ``license`` is
    null. Of several licence files in a directory the first by name with a known
    licence counts. A directory whose licence files all state unknown terms takes no
    licence from above: ``license`` is null there and ``inherited_from`` names it.
    """
    words = frozenset().union(*(terms(t) for texts in NOTICES.values() for t in texts))
    present = map_texts(files, path_col, text_col, "words array<string>", lambda: lambda t: (list(terms(t) & words),))
    counts = present.select(F.explode(F.concat("words", F.array(F.lit("")))).alias("word")).groupBy("word").count()
    files_with = {r["word"]: r["count"] for r in counts.collect()}  # one row for each notice word
    index = NoticeIndex(files_with.pop("", 0), files_with, least)
    states = re.compile(TERMS)
    form = "license string, likeness double, states_terms boolean"
    own = map_texts(files, path_col, text_col, form, lambda: lambda t: (*index.best(t), bool(states.search(t))))
    own = own.withColumnRenamed(path_col, "path").withColumns(
        {"folder": F.regexp_replace("path", "/?[^/]*$", ""), "name": F.regexp_extract("path", "[^/]*$", 0)}
    )
    own = stored(own, "file-licenses")

    first = F.min(F.struct(F.col("license").isNull().alias("unknown"), "name", "license")).alias("first")
    holders = own.where(F.col("name").rlike(LICENSE_FILE) & (F.col("license").isNotNull() | F.col("states_terms"))).groupBy("folder").agg(first)
    folders = own.where("license is null and folder is not null").select("folder").distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    climbed = folders.select("folder", F.posexplode(above).alias("depth", "above"))
    nearest = Window.partitionBy("folder").orderBy(F.desc("depth"))
    inherited = (
        climbed.join(holders.select(F.col("folder").alias("above"), "first.license"), "above")
        .withColumn("rank", F.row_number().over(nearest))
        .where("rank = 1")
        .select("folder", F.col("above").alias("inherited_from"), F.col("license").alias("inherited"))
    )
    joined = own.join(stored(inherited, "inherited-licenses"), "folder", "left")
    return joined.select(
        F.col("path").alias(path_col),
        F.coalesce("license", "inherited").alias("license"),
        "likeness",
        F.when(F.col("license").isNull(), F.col("inherited_from")).alias("inherited_from"),
    )
