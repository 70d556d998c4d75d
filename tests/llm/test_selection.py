"""Rules, mixing, classifiers and the license scan on small rows and by held-out accuracy."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from searchlens.llm import (
    language_id,
    license_scan,
    quality_classifier,
    quality_rules,
    simhash,
    source_mix,
)


def plain_measures(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_rule_ledger_matches_plain_counts(spark):
    texts = [None, "", " \n ", "one", "a b c d e a b c d e a b", "x " * 40, "same line\nsame line\n\n \nother", "# * $ é 漢字 | <b>",
             "\x0bv\x0cf\x1cg h", " ".join(str(i % 50) for i in range(3000)), "A fine text of more than ten plain words, all of them new."]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    ledger = quality_rules.rule_ledger(docs)
    for r in ledger.collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_measures(texts[r.doc_id]), r
    kept = {r.doc_id for r in ledger.filter(quality_rules.passes(quality_rules.POLICIES["v1"])).collect()}
    assert kept == {10}
    effect = {r.rule: r for r in quality_rules.ablation(ledger, quality_rules.BASE).collect()}
    assert set(effect) == {"few_words", "repeated_words"} and effect["few_words"].fails >= effect["few_words"].only_this > 0
    assert quality_rules.rule_ledger(docs.limit(0)).count() == 0


def plain_targets(sizes: dict) -> dict:
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    total, capped = sum(sizes.values()), set()
    while True:
        left = total - sum(3 * sizes[s] for s in capped)
        free = sum(weight[s] for s in names if s not in capped)
        target = {s: 3 * sizes[s] if s in capped else left * weight[s] / free for s in names}
        over = {s for s in names if target[s] > 3 * sizes[s]} - capped
        if not over:
            return target
        capped |= over


def test_mix_reaches_its_targets(spark):
    rows = [(i, "w " * (1 + i % 7), ("a", "b", "c", None, "é")[0 if i % 3 else i % 5], "k") for i in range(3000)]
    rows += [(9000, None, "b", "k"), (9001, "", "empty", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, draw string")
    sizes = Counter()
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    taken = Counter()
    mixed = source_mix.mix_sources(docs).collect()
    for r in mixed:
        taken[r.source] += len((r.text or "").split())
    for source, target in plain_targets(sizes).items():
        assert taken[source] == pytest.approx(target, abs=7), source
    assert max(Counter(r.doc_id for r in mixed).values()) <= 3
    assert Counter(source_mix.mix_sources(docs).collect()) == Counter(mixed)
    assert source_mix.mix_sources(docs.limit(0)).count() == 0


def test_document_mix(spark, tmp_path):
    rows = [(i, "w " * (i % 9), ("a", "b", None)[i % 3]) for i in range(600)] + [(700, None, "b")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    sizes = Counter()
    for i, text, source in rows:
        sizes[source] += len((text or "").split())
    target, source_of, taken = plain_targets(sizes), {i: source for i, _, source in rows}, Counter()
    for r in source_mix.document_mix(spark, str(tmp_path)).collect():
        source = source_of[r.doc_id]
        assert r.size == len((rows[r.doc_id][1] if r.doc_id < 600 else "").split()) and r.source_size == sizes[source]
        assert r.target == pytest.approx(target[source]) and r.taken <= 3 * r.size
        taken[source] += r.taken
    assert all(taken[source] == pytest.approx(target[source], abs=9) for source in target)


def test_columns_of_any_name_stay(spark):
    docs = spark.createDataFrame([(1, "some words here", "a", "b", "c")], "doc_id long, text string, noise string, has_letter string, row string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    found = quality_classifier.resample(docs, labels).first()
    assert (found.noise, found.has_letter, found.row) == ("a", "b", "c")
    model = language_id.train(docs.withColumn("lang", docs.noise))
    found = language_id.identify_language(docs, model).first()
    assert (found.noise, found.has_letter, found.row, found.lang_pred) == ("a", "b", "c", "a")
    assert [tuple(r) for r in simhash.one_per_group(docs).collect()] == [tuple(r) for r in docs.collect()]


def test_language_held_out_accuracy(spark, sf_dir, odd_dir):
    found = language_id.document_languages(spark, sf_dir).join(
        spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang"), "doc_id").filter("held_out").toPandas()
    assert (found["lang_pred"] == found["lang"]).mean() > 0.97
    assert found["score"].between(0, 1).all()
    odd = language_id.document_languages(spark, odd_dir).join(
        spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text"), "doc_id")
    assert odd.filter("text is null and lang_pred <> 'und'").count() == 0
    nothing = language_id.train(spark.createDataFrame([], "doc_id long, text string, lang string"))
    rows = spark.createDataFrame([(1, "word", 7)], "doc_id long, text string, score int")
    assert [(r.lang_pred, r.score) for r in language_id.identify_language(rows, nothing).collect()] == [("und", 0.0)]


def test_classifier_keeps_good_text(spark, sf_dir):
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    found = quality_classifier.document_quality(spark, sf_dir).join(labels, "doc_id").toPandas()
    assert found.loc[found["quality"] == 1, "kept"].mean() > 0.97
    assert found.loc[found["quality"] == 0, "kept"].mean() < 0.2
    docs = spark.createDataFrame([(1, None, 1), (2, "x", 1)], "doc_id long, text string, kept int")
    assert quality_classifier.resample(docs, labels.limit(0)).filter("kept").count() == 2
    assert quality_classifier.resample(docs.limit(0), labels).count() == 0


def test_kth_largest(spark):
    keys = [-2**62, -5, -5, 0, 3, 2**40, 2**62]
    frame = spark.createDataFrame([(k,) for k in keys], "draw_key long")
    assert [quality_classifier.kth_largest(frame, k) for k in (1, 3, 5, 7)] == [2**62, 3, -5, -2**62]


def test_license_scan_inherits_from_the_nearest_folder(spark):
    apache, mit = "Licensed under the Apache License, Version 2.0.", "Some words.\nReleased under the MIT License.\n"
    rows = [(1, "p/LICENSE", apache), (2, "p/a.txt", "text"), (3, "p/x/y/b.txt", None), (4, "p/x/LICENSE.md", mit), (5, "p/x/c.txt", ""),
            (6, "q/d.txt", "the version of the work under this is free"), (7, "p/own.txt", "intro\n" + mit), (8, None, "text"), (9, "top.txt", "text"),
            (2, "p/a.txt", "text")]
    files = spark.createDataFrame(rows, "doc_id long, path string, text string")
    found = {r.doc_id: (r.license, r.inherited_from) for r in license_scan.scan_licenses(files).collect()}
    assert found == {1: ("Apache-2.0", None), 2: ("Apache-2.0", "p"), 3: ("MIT", "p/x"), 4: ("MIT", None), 5: ("MIT", "p/x"),
                     6: (None, None), 7: ("MIT", None), 8: (None, None), 9: (None, None)}
    assert license_scan.scan_licenses(files).count() == len(rows)
    assert license_scan.scan_licenses(files.limit(0)).count() == 0


def test_several_licenses(spark):
    freedom = ("When we speak of free software, we are referring to freedom, not price. The GNU General Public License is a free, copyleft license for\n"
               "software and other kinds of works.\n\nThe licenses for most software are designed to take away your freedom.")
    stated = {
        "SPDX-License-Identifier: MIT AND (Apache-2.0 OR BSD-3-Clause)": "MIT AND (Apache-2.0 OR BSD-3-Clause)",
        "/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note OR MIT) */": "GPL-2.0 WITH Linux-syscall-note OR MIT",
        "# SPDX-License-Identifier: (MIT OR ISC) AND (Zlib OR 0BSD)": "(MIT OR ISC) AND (Zlib OR 0BSD)",
        "SPDX-License-Identifier: MIT\nSPDX-License-Identifier: ISC OR Zlib\nSPDX-License-Identifier: MIT": "MIT AND (ISC OR Zlib)",
        "SPDX-License-Identifier: (MIT": None,
        "This tool is dual-licensed under the GPL v2 and the MIT license.": "GPL-2.0 OR MIT",
        "Licensed under the Apache License, Version 2.0 <LICENSE-APACHE or\nhttp://www.apache.org/licenses/LICENSE-2.0> or the MIT license": "Apache-2.0 OR MIT",
        "The code is licensed under the MIT License. The texts are licensed under CC BY 4.0.": "MIT AND CC-BY-4.0",
        license_scan.WORDINGS["MIT"] + " and so on.\n\nPart two\n" + license_scan.WORDINGS["BSD-3-Clause"]: "MIT AND BSD-3-Clause",
        "They spoke of a car and the MIT license.": None,
        "Released under CC0 1.0.": "CC0-1.0", "CC0 1.0 Universal": "CC0-1.0", "Boost Software License - Version 1.0 - August 17th, 2003": "BSL-1.0",
        "Distributed under the Boost Software License, Version 1.0. (See the file": "BSL-1.0", license_scan.WORDINGS["BSL-1.0"]: "BSL-1.0",
        "available under the terms of the Eclipse Public License v. 2.0 which": "EPL-2.0", "under EPL 1.0": "EPL-1.0",
        "under the zlib license": "Zlib", license_scan.WORDINGS["Zlib"]: "Zlib", "Released under the Unlicense.": "Unlicense",
        "This is free and unencumbered software released into the public domain.": "Unlicense", freedom: "GPL-3.0",
        license_scan.WORDINGS["AGPL-3.0"]: "AGPL-3.0", license_scan.WORDINGS["LGPL-2.1"]: "LGPL-2.1", license_scan.WORDINGS["GPL-2.0"]: "GPL-2.0",
        license_scan.TITLES["GPL-3.0"] + "\n" + freedom + "\nlinked with a work under version 3 of the GNU Affero General Public License": "GPL-3.0",
    }
    files = spark.createDataFrame(list(enumerate(stated)), "doc_id long, text string")
    assert {r.text: r.license for r in license_scan.own_license(files).collect()} == stated


def test_license_versions_and_variants(spark):
    bsd = license_scan.WORDINGS["BSD-3-Clause"].replace("the copyright holder nor", "Example Ltd nor")
    stated = {
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0",
        "under the GNU Lesser General Public License v2.1": "LGPL-2.1",
        "it under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version 3 of the License, or": "GPL-3.0",
        "    GNU GENERAL PUBLIC LICENSE\n     Version 2, June 1991\n\n Copyright (C) 1989": "GPL-2.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "Licensed under CC BY-SA 3.0.": "CC-BY-SA-3.0",
        "This is under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "# Released under the MIT License.": "MIT", "MIT License": "MIT", "The MIT License (MIT)\n\nCopyright": "MIT",
        "The tool, with all of its parts and many words more, is released under the MIT License, as are its manuals and examples.": "MIT",
        "// SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0", "# SPDX-License-Identifier: Zlib": "Zlib",
        "Copyright 2020\n" + license_scan.WORDINGS["BSD-2-Clause"]: "BSD-2-Clause", "Copyright 2020\n" + bsd: "BSD-3-Clause",
        "subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy": "MPL-2.0",
        license_scan.WORDINGS["ISC"]: "ISC", "Apache License\nVersion 2.0, January 2004": "Apache-2.0",
        "They spoke of the MIT License all day.": None, "Kommt mit der Lizenz under the license": None, "A driver's license, version 3.": None,
    }
    files = spark.createDataFrame(list(enumerate(stated)), "doc_id long, text string")
    assert {r.text: r.license for r in license_scan.own_license(files).collect()} == stated
