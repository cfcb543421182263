"""Similarity join, repeated lines, fingerprints and licences against plain versions."""

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from asterion.llm import fingerprints, licences, repeated_lines, similar

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def groups(texts):
    sets = {}
    for doc, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {doc: doc for doc in texts}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {doc: low if at == high else at for doc, at in label.items()}
    return {doc: (len(sets[doc]), label[doc]) for doc in texts}


def family(spark):
    """Made-up near copies: a long chain of small edits, a crowd of edits of one text, and texts that share a passage."""
    base = [f"word{i}" for i in range(120)]
    texts = [" ".join(base[i:] + [f"new{j}" for j in range(i)]) for i in range(0, 60, 4)]
    texts += [" ".join(f"edit{n}" if i in (n % 90, n * 7 % 110, n * 13 % 117) else w.upper() for i, w in enumerate(base)) for n in range(90)]
    texts += [" ".join([*base[:50], *(f"own{n}x{i}" for i in range(n % 30))]) for n in range(60)]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


@pytest.mark.parametrize("table", ["odd_docs", "documents", "family"])
def test_similar_documents(spark, table, request):
    docs = family(spark) if table == "family" else request.getfixturevalue(table)
    wanted = groups({row.doc_id: row.text for row in docs.collect()})
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in similar.groups(docs).collect()} == wanted


def test_outlines_never_hide_common_shingles():
    draw = np.random.default_rng(5)
    for size, other_size, common in ((0, 3, 0), (1, 1, 1), (40, 70, 31), (600, 500, 450), (3000, 9000, 2900), (900, 900, 0)):
        pool = np.unique(draw.integers(0, 1 << 63, size + other_size + 9, dtype=np.uint64))
        one, other = pool[:size], pool[size - common:size - common + other_size]
        bound = similar.most_common(similar.outline(one), similar.outline(other), size + other_size)
        assert common <= bound and (common or bound < 0.7 * size or size < 9)


def test_prefixes_share_as_many_shingles_as_they_need():
    """Made-up pairs of similar sets: of rare shingles, of uneven ones, and of frequent ones only, as in a crowd of copies."""
    draw = np.random.default_rng(11)
    lengths = set()
    for least, spread in ((0, 0), (-400, 400), (400, 40)):
        counts = (least + draw.random(similar.CELLS) * 2 * spread).astype(np.int32)
        for size in (1, 2, 5, 40, 300):
            for edits in {0, size // 20, size // 8}:
                pool = np.unique(draw.integers(0, 1 << 63, size + edits, dtype=np.uint64))
                draw.shuffle(pool)
                one, other = np.sort(pool[:size]), np.sort(pool[edits:])
                common = len(np.intersect1d(one, other))
                if 100 * common >= similar.PERCENT * (2 * size - common):
                    (a, of_a), (b, of_b) = similar.prefix(one, counts), similar.prefix(other, counts)
                    assert len(np.intersect1d(a, b)) >= min(of_a, of_b)
                    lengths.add(of_a)
    assert min(lengths) == 1 and max(lengths) > 3


def test_one_of_each_group_stays(odd_docs, no_docs):
    kept = similar.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns and {row.doc_id for row in kept.collect()} == {1, 2, 3, 4, 6, 7, 8, 9}
    assert not similar.keep_one_of_each(no_docs).count()


def without_repeats(texts, min_words):
    lines = {doc: [(i, line) for i, line in enumerate((text or "").split("\n")) if WORD.search(line)] for doc, text in texts.items()}
    seen, cut = set(), defaultdict(set)
    for doc in sorted(lines):
        for start in range(len(lines[doc])):
            words = 0
            for end in range(start, len(lines[doc])):
                words += len(WORD.findall(lines[doc][end][1]))
                run = tuple(line for _, line in lines[doc][start:end + 1])
                if words >= min_words and run in seen:
                    cut[doc] |= set(range(lines[doc][start][0], lines[doc][end][0] + 1))
                seen.add(run)
    return {doc: text and "\n".join(line for i, line in enumerate(text.split("\n")) if i not in cut[doc]) for doc, text in texts.items()}


def shared_runs(spark):
    """Made-up texts that share runs of lines with several earlier texts, which go on differently."""
    line = [" ".join(f"l{i}w{j}" for j in range(14)) for i in range(9)]
    long = [" ".join(f"p{i}w{j}" for j in range(60)) for i in range(4)]
    texts = [[*line[:4], "other end"], [*line[:5], "own"], line[:5], [*line[2:9], "", *line[:3]], ["x", *line[:9], "y"],
             [long[0], long[2]], [long[3], long[1]], long[:2], [long[0], "", long[1], "", "z"], [*line[:2], "", *line[2:6]], line[:4] * 3]
    draw = np.random.default_rng(7)
    texts += [["ab cd " * int(n) for n in draw.integers(0, 14, 30)] for _ in range(40)]
    return spark.createDataFrame([(i, "\n".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")


def test_smallest_line_of_each_window():
    draw = np.random.default_rng(3)
    hashes = draw.integers(0, 6, 40, dtype=np.uint64)  # few values, so that many lines tie
    starts = np.sort(draw.integers(0, 40, 60))
    ends = np.minimum(starts + draw.integers(1, 9, 60), 40)
    found = repeated_lines.smallest_lines(hashes, starts, ends)
    assert found.tolist() == [min(range(a, b), key=lambda i: (hashes[i], -i)) for a, b in zip(starts, ends, strict=True)]
    assert not len(repeated_lines.smallest_lines(hashes[:0], starts[:0], ends[:0]))


@pytest.mark.parametrize("table", ["odd_docs", "documents", "shared_runs"])
def test_repeated_lines(spark, table, request):
    docs = shared_runs(spark) if table == "shared_runs" else request.getfixturevalue(table)
    found = repeated_lines.without_repeats(docs)
    assert found.columns == docs.columns
    texts = {row.doc_id: row.text for row in docs.collect()}
    assert {row.doc_id: row.text for row in found.collect()} == without_repeats(texts, repeated_lines.MIN_WORDS)


def test_fingerprints_share_long_passages():
    passage = "a passage that both of these texts have word for word, é"
    texts = ["x" * 70 + passage + "tail " * 9, "other start " + passage, "", "short", "short"]
    found = list(fingerprints.winnow(pa.array(texts)))
    at = {h: int(p) for h, p in zip(*found[0], strict=True)}
    shared = [(at[h], int(p)) for h, p in zip(*found[1], strict=True) if h in at]
    assert shared and all(a - 70 == b - 12 for a, b in shared)
    assert not len(found[2][0]) and found[3][0].tolist() == found[4][0].tolist()


def test_comparison_with_edits(odd_docs, no_docs):
    rows = sorted(fingerprints.compare_with_edits(odd_docs).collect(), key=lambda row: -row.doc_id)
    texts = {row.doc_id: row.text or "" for row in odd_docs.collect()}
    assert [row.n_chars for row in rows] == [len(texts[row.doc_id]) for row in rows]
    assert rows[0].near_next == 1 and rows[0].fingerprint == rows[1].fingerprint
    assert not fingerprints.compare_with_edits(no_docs).count()


def test_licences(spark, odd_docs, no_docs):
    notice = licences.TEMPLATES["MIT"][2]
    docs = spark.createDataFrame([(1, "some words before " + notice.replace(" ", "\n") + " and after"), (2, "the MIT campus"),
                                  (3, "x y Licensed under the Apache License, version 2.0.")], "doc_id long, text string")
    found = {(row.doc_id, row.licence, row.first_word) for row in licences.scan(docs).collect()}
    assert found == {(1, "MIT", 3), (3, "Apache-2.0", 2)}
    assert not licences.scan(odd_docs).count() + licences.scan(no_docs).count()


def test_licence_notices_do_not_depend_on_neighbours(spark):
    """Made-up texts that are only a notice, in one partition, after a text of every length up to two steps."""
    notice = licences.TEMPLATES["MIT"][2]
    for before in range(0, 64, 7):
        docs = spark.createDataFrame([(0, "word " * before), *((i, notice) for i in range(1, 6))], "doc_id long, text string").coalesce(1)
        found = sorted((row.doc_id, row.licence, row.first_word) for row in licences.scan(docs).collect())
        assert found == [(i, "MIT", 0) for i in range(1, 6)]


def test_every_licence_keeps_its_name(spark):
    texts = [(name, text) for name, notices in licences.TEMPLATES.items() for text in notices]
    docs = spark.createDataFrame([(i, f"first some words {text} and others") for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    found = sorted((row.doc_id, row.licence, row.first_word, row.contained) for row in licences.scan(docs).collect())
    assert found == [(i, name, 3, 1.0) for i, (name, _) in enumerate(texts)]


def test_versions_of_licences(spark):
    """Made-up sentences: a version is only named where it stands in the text."""
    long = "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"
    texts = {
        "Licensed under the GNU General Public License": "GPL-1.0-or-later",
        "This tool is licensed under the GNU General Public License, version 1": "GPL-1.0-or-later",
        "Licensed under the GNU General Public License, version 3": "GPL-3.0",
        "Licensed under the GNU Lesser General Public License v2.0": "LGPL-2.0-or-later",
        "Licensed under the GNU Lesser General Public License v2.1": "LGPL-2.1",
        f"{long}.": "GPL-1.0-or-later", f"{long}; either version 1 of the License": "GPL-1.0-or-later",
        f"{long}; either version 2 of the License": "GPL-2.0",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted((row.doc_id, row.licence) for row in licences.scan(docs).collect()) == list(enumerate(texts.values()))


def test_neighbouring_notices_are_all_found(spark):
    by, by_nc = licences.TEMPLATES["CC-BY-4.0"][1], licences.TEMPLATES["CC-BY-NC-4.0"][1]
    docs = spark.createDataFrame([(1, f"{by}. {by_nc}. {by}. {by}.")], "doc_id long, text string")
    found = sorted((row.first_word, row.licence) for row in licences.scan(docs).collect())
    assert [name for _, name in found] == ["CC-BY-4.0", "CC-BY-NC-4.0", "CC-BY-4.0", "CC-BY-4.0"]


def test_notices_as_they_stand_in_files(spark):
    """Notices with made-up holders: each gives its own licence and no other."""
    gnu = ("{0} is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {1} as published by\n"
           "# the Free Software Foundation, either version {2} of the License, or\n# (at your option) any later version.")
    bsd = ("Copyright (c) 2020, Some Holder\n\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted "
           "provided that the following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this\n"
           "   list of conditions and the following disclaimer.\n\n2. Redistributions in binary form must reproduce the above copyright notice,\n"
           "   this list of conditions and the following disclaimer in the documentation\n   and/or other materials provided with the distribution.\n\n"
           "{}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\"")
    texts = {
        "GPL-2.0": gnu.format("This program", "General Public License", 2), "GPL-3.0": gnu.format("Some Tool", "General Public License", 3),
        "LGPL-3.0": gnu.format("This library", "Lesser General Public License", 3), "AGPL-3.0": gnu.format("Some Tool", "Affero General Public License", 3),
        "BSD-2-Clause": bsd.format(""),
        "BSD-3-Clause": bsd.format("3. Neither the name of Some Holder nor the names of its\n   contributors may be used to endorse or promote products "
                                   "derived from\n   this software without specific prior written permission.\n\n"),
        "ISC": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the "
               "above\ncopyright notice and this permission notice appear in all copies.\n\nTHE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS "
               "ALL WARRANTIES\nWITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES",
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    }
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts.values())], "doc_id long, text string")
    assert sorted((row.doc_id, row.licence) for row in licences.scan(docs).collect()) == list(enumerate(texts))
