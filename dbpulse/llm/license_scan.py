"""License notices inside documents, by conditional compression.

A notice compresses well when its own template is the dictionary. Every block
of text around a licensing word is compressed with each template as a raw
zstandard dictionary. The templates are then compared word by word, in the
order of the bytes they save, and the first whose wording is really there wins.
"""

from __future__ import annotations

import re
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dbpulse.llm.storage import read_table
from dbpulse.llm.workers import share_package

# Short notices, standard file headers up to their version, and titles of the full texts, with SPDX identifiers.
WORDINGS = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
)
# Every license is also named by a line with its identifier; the GNU family adds which versions it allows.
NOTICES = WORDINGS + tuple(
    (license_id, f"SPDX-License-Identifier: {license_id}{versions}")
    for license_id in dict.fromkeys(license_id for license_id, _ in WORDINGS)
    for versions in (("", "-only", "-or-later") if "GPL" in license_id else ("",))
)
# Every template has one of these, in lower case.
MARKER = re.compile(r"licen|permission|redistribution|public\W+domain")
WORD = re.compile(r"[^\W_]+(?:[.\-][^\W_]+)*")
REACH = max(len(wording) for _, wording in NOTICES) + 40
# Share of a template's words that may be missing, or be added inside it.
TOLERANCE = 0.2
# Names and numbers at a template's end decide which license it is, so these last words must all be there.
DECISIVE = 3

FOUND = "array<struct<license: string, start: int, end: int, saved_bytes: int, missing: array<string>, added: array<string>, exact: boolean>>"


def words_of(text: str) -> list[tuple[str, int, int]]:
    return [(match[0].lower(), match.start(), match.end()) for match in WORD.finditer(text)]


class Templates:
    def __init__(self) -> None:
        self.plain = zstandard.ZstdCompressor(level=3)
        self.each = []
        for license_id, wording in NOTICES:
            dictionary = zstandard.ZstdCompressionDict(wording.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
            self.each.append((license_id, [word for word, _, _ in words_of(wording)], compressor))

    def find(self, text: str | None) -> list[dict]:
        """The notices of a whole text, in order, without overlaps."""
        lower = (text or "").lower()
        # Lower case may change the length of a few letters; then places are sought in the text itself.
        lower = lower if len(lower) == len(text or "") else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        found, at, done = [], 0, 0
        while marker := MARKER.search(lower, at):
            notices = self.within(text, max(done, marker.start() - REACH), marker.end() + REACH)
            found += notices
            done = notices[-1]["end"] if notices else done
            at = done if notices else marker.end()
        return found

    def within(self, text: str, start: int, end: int) -> list[dict]:
        """The best notice of a block, after those that stand before it."""
        notice = self.best(text[start:end], start)
        return [*self.within(text, start, notice["start"]), notice] if notice else []

    def best(self, block: str, start: int) -> dict | None:
        """The template with the largest saving whose wording the block holds."""
        content, words = block.encode("utf-8", "replace"), words_of(block)
        size = len(self.plain.compress(content))
        present = {word for word, _, _ in words}
        savings = [(size - len(compressor.compress(content)), license_id, template) for license_id, template, compressor in self.each if present.issuperset(template[-DECISIVE:])]
        for saved, license_id, template in sorted(savings, key=lambda saving: -saving[0]):
            notice = wording_difference(template, words)
            if notice:
                first, last, missing, added = notice
                places = {"start": start + words[first][1], "end": start + words[last][2]}
                return {"license": license_id, **places, "saved_bytes": saved, "missing": missing, "added": added, "exact": not missing and not added}
        return None


def wording_difference(template: list[str], words: list[tuple[str, int, int]]) -> tuple[int, int, list[str], list[str]] | None:
    """First and last word of the template's passage, with the words missing from it and added to it.

    None if more than the tolerated share differs or a decisive word is missing.
    """
    matches = [m for m in SequenceMatcher(None, template, [word for word, _, _ in words], autojunk=False).get_matching_blocks() if m.size]
    if not matches:
        return None
    # Single words of the template may also stand far from the notice: keep the run of matches that differs least.
    runs = [matches[i:j] for i in range(len(matches)) for j in range(i + 1, len(matches) + 1)]
    matches = min(runs, key=lambda run: run[-1].b + run[-1].size - run[0].b - 2 * sum(m.size for m in run))
    kept = {m.a + i for m in matches for i in range(m.size)}
    places = [m.b + i for m in matches for i in range(m.size)]
    missing = [word for place, word in enumerate(template) if place not in kept]
    added = [words[i][0] for i in range(places[0], places[-1] + 1) if i not in set(places)]
    tail = {*range(max(len(template) - DECISIVE, 0), len(template))}
    if len(missing) + len(added) > TOLERANCE * len(template) or not tail <= kept:
        return None
    return places[0], places[-1], missing, added


@lru_cache(maxsize=1)
def templates() -> Templates:
    return Templates()


def license_notices(texts: pa.Array) -> pa.Array:
    """All notices of each whole text; none in a null or empty one."""
    kind = pa.list_(
        pa.struct(
            [("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("saved_bytes", pa.int32()),
             ("missing", pa.list_(pa.string())), ("added", pa.list_(pa.string())), ("exact", pa.bool_())]
        )
    )
    return pa.array([templates().find(text.as_py()) for text in texts], kind)


def find_licenses(docs: DataFrame) -> DataFrame:
    """One row per notice: doc_id, license, its place in the text, and how its wording differs."""
    share_package(docs.sparkSession)
    return docs.select("doc_id", F.arrow_udf(license_notices, FOUND)("text").alias("notices")).select("doc_id", F.inline("notices"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents."""
    return find_licenses(read_table(spark, folder, "documents"))
