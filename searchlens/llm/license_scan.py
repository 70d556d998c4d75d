"""Find the licence of every file: from its own text, or else from the nearest licence file above it.

Stretches of a text become sparse TF-IDF vectors and are compared by cosine with licence statements
of the same length. Terms that tell versions and variants apart have to agree. A text can state several licences.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.llm.text_arrays import LOWER, hashed_tokens, text_groups

_GNU = {"GPL": ("General", ("1.0", "2.0", "3.0")), "LGPL": ("Lesser General", ("2.1", "3.0")), "AGPL": ("Affero General", ("3.0",))}
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
       "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
# What licences are called, by SPDX identifier.
NAMES: dict[str, tuple[str, ...]] = {
    "MIT": ("MIT License", "MIT License (MIT)", "MIT"),
    "ISC": ("ISC License", "ISC License (ISC)"),
    "BSD-2-Clause": ("BSD 2-Clause License", "BSD 2-Clause Simplified License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "BSD 3-Clause New or Revised License", "3-Clause BSD License", "New BSD License", "Modified BSD License"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License Version 2.0, January 2004", "Apache 2.0 License", "Apache-2.0",
                   "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    **{f"MPL-{v}": (f"Mozilla Public License, version {v}", f"MPL {v}") for v in ("1.1", "2.0")},
    "LGPL-2.0": ("GNU Library General Public License, version 2", "GNU Lesser General Public License, version 2.0", "LGPL 2.0",
                 "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991"),
    **{f"{short}-{v}": tuple(f"{gnu}{name}" for gnu in ("GNU ", "") for name in (
        f"{kind} Public License, version {v}", f"{kind} Public License {short} version {v}", f"{short} {v}", f"{short} {v} License")) + (
        f"GNU {kind} Public License as published by the Free Software Foundation, either version {v} of the License",
        f"GNU {kind} Public License as published by the Free Software Foundation, version {v}",
        f"version {v} of the GNU {kind} Public License")
       for short, (kind, versions) in _GNU.items() for v in versions},
    **{f"CC-{short}-{v}": (f"CC {short} {v}", f"CC {short} {v} License", f"Creative Commons {name} {v}", f"Creative Commons {name} {v} License",
                           f"Creative Commons {name} {v} International", f"Creative Commons {name} {v} International License",
                           f"Creative Commons {name} {v} International Public License")
       for short, name in _CC.items() for v in ("1.0", "2.0", "2.5", "3.0", "4.0")},
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 License", "CC0 1.0 Universal", "Creative Commons CC0 1.0 Universal", "Creative Commons Zero 1.0"),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License - Version 1.0 - August 17th, 2003", "Boost License 1.0", "Boost 1.0", "BSL 1.0"),
    **{f"EPL-{v}": (f"Eclipse Public License - v {v}", f"EPL {v}", f"EPL {v} License") for v in ("1.0", "2.0")},
    "Zlib": ("zlib License", "zlib/libpng License"),
    "Unlicense": ("Unlicense", "Unlicense License"),
}
# Title lines with the date of the text.
TITLES: dict[str, str] = {
    "GPL-1.0": "GNU GENERAL PUBLIC LICENSE Version 1, February 1989", "GPL-2.0": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007", "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007", "AGPL-3.0": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
}
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
        "are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution. ")
_AS_IS = "This software is provided by the copyright holders and contributors as is and any express or implied warranties"
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
# From the preambles of the GNU licences.
_FREEDOM = "intended to guarantee your freedom to share and change free software--to make sure the software is free for all its users"
_COPYLEFT = "copyleft license for software and other kinds of works"
# Licences that are given by their wording, often without a name.
WORDINGS: dict[str, str] = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "ISC": f"{_ISC}, provided that the above copyright notice and this permission notice appear in all copies.",
    "0BSD": f"{_ISC}. The software is provided as is and the author disclaims all warranties with regard to this software",
    "BSD-2-Clause": _BSD + _AS_IS,
    "BSD-3-Clause": _BSD + "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
                           "derived from this software without specific prior written permission. " + _AS_IS,
    "BSL-1.0": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
               "documentation covered by this license",
    "Zlib": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and "
            "redistribute it freely, subject to the following restrictions",
    "Unlicense": "unencumbered software released into the public domain",
    "GPL-2.0": _FREEDOM, "LGPL-2.1": f"{_FREEDOM}. This license, the Lesser General Public License, applies to some specially designated software packages",
    "GPL-3.0": _COPYLEFT, "AGPL-3.0": f"{_COPYLEFT}, specifically designed to ensure cooperation with the community in the case of network server software",
}
LICENSE_FILE = r"(?i)^(licen[cs]e|copying)([.\-_].*)?$"
# Every statement has one of these.
HINT = (r"(?i)licen[sc]e|gpl|mpl|epl|apache|bsd|bsl|boost|under (the )?(terms of the )?mit\b|cc[ -]by|cc0|creative\s+commons|permission\s+(is|to)"
        r"|redistribution\s+and|unencumbered|freedom\s+to\s+share")
# An identifier, or several joined by AND and OR, in brackets or not.
SPDX = regex.compile(r"SPDX-License-Identifier:[ \t]*(?P<all>(?P<one>[\w.+-]+(?:[ \t]+WITH[ \t]+[\w.+-]+)?|\([ \t]*(?&all)[ \t]*\))"
                     r"(?:[ \t]+(?:AND|OR)[ \t]+(?&one))*)")
WORD = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
# Terms, besides version numbers, that a statement and a text must have alike.
TELLING = frozenset("under subject lesser library affero nc sa nd noncommercial sharealike noderivatives noderivs simplified revised modified new".split())


def _words(text: str) -> list[str]:
    """Lower-case words and numbers. "Version 3", "v3" and "3.0" are all "3"."""
    text = re.sub(r"v(?=\d)", " ", text.lower().replace("licence", "license"))
    return [word[:-2] if word.endswith(".0") else word for word in WORD.findall(text) if word not in ("v", "version")]


def _telling(words: list[str]) -> list[str]:
    return sorted(word for word in words if word in TELLING or word[0].isdigit() and (len(word) == 1 or word[1] == "."))


class Statement(NamedTuple):
    """``words`` that give a licence, found in a text by the word at ``anchor``."""

    license: str
    words: list[str]
    anchor: int
    whole_lines: bool = False
    telling: list[str] | None = None
    # Counts only close behind another statement: "and the MIT license".
    added: bool = False


class Found(NamedTuple):
    """A statement at the words from ``start`` to ``stop`` of a text."""

    start: int
    stop: int
    cosine: float
    statement: Statement


# Words between two statements of one sentence, at most, and those that leave a choice between them.
REACH = 16
CHOICE = frozenset("dual dually either or choice option".split())

def _statements() -> list[Statement]:
    found = [Statement(name, _words(text), 0) for name, text in WORDINGS.items()]
    for name, calls in NAMES.items():
        for call in calls:
            for lead in ("", "The ", "License: ", "under ", "under the ", "under the terms of the ", "subject to the terms of the ",
                         "and ", "and the ", "or ", "or the "):
                words, added = _words(lead + call), lead.startswith(("and", "or"))
                whole_lines = not added and not lead.startswith(("under", "subject"))
                found.append(Statement(name, words, len(_words(lead)), whole_lines, _telling(words), added))
    found += [Statement(name, _words(text), 0, True, _telling(_words(text))) for name, text in TITLES.items()]
    # A bare word is no title.
    return [s for s in found if len(s.words) > 1]


STATEMENTS = _statements()
TITLE_WORDS = [_words(text) for text in TITLES.values()]


def _stated(text: str) -> str | None:
    """What a text's SPDX lines say, without "only" and "or later". Several lines all apply."""
    found = dict.fromkeys(re.sub(r"-only\b|-or-later\b|\+", "", match["all"]) for match in SPDX.finditer(text))
    if len(found) < 2:
        return next((name[1:-1].strip() if name[0] == "(" and name.find(")") == len(name) - 1 else name for name in found), None)
    return " AND ".join(f"({name})" if " OR " in name and name[0] != "(" else name for name in found)


def _apart(found: list[Found]) -> list[Found]:
    """The statements that count: the most similar of those that overlap, then the first, then the longest.

    Behind the title of a licence, names of others belong to its text.
    """
    kept: list[Found] = []
    titled = False
    for one in sorted(found, key=lambda one: (one.start, -one.stop)):
        titled = titled or one.statement.words in TITLE_WORDS and one.cosine > 0.99
        if kept and one.start < kept[-1].stop:
            if one.cosine > kept[-1].cosine and not one.statement.added:
                kept[-1] = one
        elif one.statement.added and not (kept and one.start - kept[-1].stop <= REACH):
            continue
        elif not (titled and kept and one.statement.telling is not None and one.statement.words not in TITLE_WORDS):
            kept.append(one)
    return kept


def _joined(found: list[Found], words: list[str]) -> str:
    """All licences found, in order: with OR where the sentence leaves a choice, else with AND."""
    names = list(dict.fromkeys(one.statement.license for one in found))
    gaps = [(max(a.start - 4, 0), b.start + 1, b.start - a.stop) for a, b in zip(found, found[1:]) if a.statement.license != b.statement.license]
    choice = all(gap <= REACH and CHOICE & set(words[start:stop]) for start, stop, gap in gaps)
    return (" OR " if choice else " AND ").join(names)


def term_weights(files: DataFrame) -> dict[str, float]:
    """Inverse document frequency of the statements' terms over all files, and of unseen terms under "". Bounded by the statements."""
    def key(term: str) -> int:
        data = np.frombuffer(term.encode(), np.uint8)
        return int(hashed_tokens(data, np.array([0, len(data)]))[1][0])

    keys = {term: key(term) for term in sorted({word for s in STATEMENTS for word in s.words})}
    known = np.unique(np.array(list(keys.values()), np.uint64))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = np.zeros(len(known), np.int64), 0
        for batch in batches:
            total += len(batch)
            for _, data, offsets in text_groups(batch.column(0)):
                text, hashes, _ = hashed_tokens(LOWER[data], offsets)
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = known[at] == hashes
                seen = np.zeros((len(offsets) - 1, len(known)), bool)
                seen[text[hit], at[hit]] = True
                found += seen.sum(axis=0)
        yield pa.record_batch([pa.array(np.arange(len(known) + 1)), pa.array(np.append(found, total))], ["term", "files"])

    rows = files.select("text").mapInArrow(counted, "term long, files long").groupBy("term").agg(F.sum("files").alias("files"))
    counts = {row["term"]: row["files"] for row in rows.collect()}
    total = counts.get(len(known), 0)
    weight = {key: 1 + math.log((total + 1) / (counts.get(i, 0) + 1)) for i, key in enumerate(known.tolist())}
    return {term: weight[key] for term, key in keys.items()} | {"": 1 + math.log(total + 1)}


def own_license(files: DataFrame, min_cosine: float = 0.7) -> DataFrame:
    """``files`` with ``license``, all that the text states as one SPDX expression, and ``similarity``, that of the least similar statement.

    NULL below ``min_cosine``, for NULL or empty texts, and for licences named without their version. SPDX lines
    count as they stand, but for "only" and "or later". Columns of the two names are replaced.
    """
    weights = term_weights(files)
    unseen = weights[""]

    def vector(words: list[str]) -> tuple[dict[str, float], float]:
        terms = {word: n * weights.get(word, unseen) for word, n in Counter(words).items()}
        return terms, math.sqrt(sum(w * w for w in terms.values()))

    anchored = defaultdict(lambda: defaultdict(list))
    for s in STATEMENTS:
        anchored[s.words[s.anchor]][s.anchor, len(s.words)].append((s, *vector(s.words)))
    anchored = {word: dict(shapes) for word, shapes in anchored.items()}

    def best(text: str) -> tuple[float | None, str | None]:
        if stated := _stated(text):
            return 1.0, stated
        words, edges = [], {0}
        for line in text.split("\n"):
            words += _words(line)
            edges.add(len(words))
        found = []
        for at, word in enumerate(words):
            for (anchor, size), statements in anchored.get(word, {}).items():
                start, stop = at - anchor, at - anchor + size
                if start < 0:
                    continue
                part = words[start:stop]
                telling, lines = _telling(part), start in edges and stop in edges
                terms = None
                for s, other, norm in statements:
                    if s.whole_lines and not lines or s.telling is not None and s.telling != telling or s.added and part[0] != s.words[0]:
                        continue
                    if terms is None:
                        terms, length = vector(part)
                    cosine = round(sum(w * terms.get(term, 0) for term, w in other.items()) / (norm * length), 9)
                    if cosine >= min_cosine:
                        found.append(Found(start, stop, cosine, s))
        found = _apart(found)
        return (min(one.cosine for one in found), _joined(found, words)) if found else (None, None)

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            found: list[tuple[float | None, str | None]] = [(None, None)] * len(batch)
            for i in np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, HINT), False).to_numpy(zero_copy_only=False)).tolist():
                found[i] = best(texts[i].as_py())
            yield pa.record_batch([*batch.columns, pa.array([name for _, name in found], pa.string()),
                                   pa.array([score for score, _ in found], pa.float64())],
                                  [*batch.schema.names, "license", "similarity"])

    files = files.drop("license", "similarity")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in files.schema.fields)
    return files.mapInArrow(scanned, f"{fields}, license string, similarity double")


def _folder(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licenses(files: DataFrame) -> DataFrame:
    """``(doc_id, path, license, similarity, inherited_from)`` for every row of ``files(doc_id, path, text)``.

    A file without a statement takes the licence of the nearest folder above it that holds a
    licence file with one; ``inherited_from`` names that folder ('' is the top). Of several such
    files in a folder the most similar counts, then the first by path. A NULL path has no folder.
    """
    scanned = own_license(files.select("doc_id", "path", "text")).drop("text").withColumn("folder", _folder(F.col("path")))
    stated = scanned.filter(F.regexp_extract("path", "[^/]*$", 0).rlike(LICENSE_FILE) & F.col("license").isNotNull()).groupBy(
        F.col("folder").alias("holder")).agg(F.min_by("license", F.struct(-F.col("similarity"), "path")).alias("given"))
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    folders = files.select(_folder(F.col("path")).alias("folder")).filter("folder is not null").distinct()
    nearest = folders.select("folder", F.explode(F.array_distinct(above)).alias("holder")).join(stated, "holder").groupBy(
        F.col("folder").alias("of")).agg(F.max_by(F.struct("holder", "given"), F.length("holder")).alias("near"))
    inherits = F.col("license").isNull()
    return scanned.join(nearest, F.col("folder") == F.col("of"), "left").select(
        "doc_id", "path", F.coalesce("license", "near.given").alias("license"), "similarity",
        F.when(inherits, F.col("near.holder")).alias("inherited_from"))
