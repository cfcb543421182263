"""Find licence notices in documents.

Overlapping windows over a text are compared with licence templates by MinHash: the smallest
values of `BANDS` hash functions over a window's five-word shingles, each a band of its own.
Windows begin and end with their text, so what is found in it does not depend on other texts.
A notice that stands whole in a text lies whole in some window, of whose shingles it makes up
at least a third, so one of the bands is equal with a probability above 0.9999. The windows
that a template is retrieved for are then compared with it exactly: a match holds at least
`CONTAINED` percent of the template's shingles, and one with the version if the template names one.

Licences share much of their wording. Where templates match at overlapping places, the one
with the most shingles in the text stands for them, and of equal ones the one of which the
largest share is there: the longer notice wins if the text has what it adds, the shorter if not.

Words are runs of letters and digits, in lower case. Defined cases: a null or empty text, or
one with fewer than five words, has no notice, and documents without notices have no row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asterion.llm.blocks import mix, shingle_hashes, span_hashes, text_blocks, words_of

SHINGLE_WORDS = 5
CONTAINED = 75
BANDS = 32

_GNU = ("This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as published "
        "by the Free Software Foundation; either version {version} of the License")
_GNU_ONLY = "you can redistribute it and/or modify it under the terms of the GNU {name} version {version} as published by the Free Software Foundation"
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met")
_BSD_CONDITIONS = (
    ": 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution. ")
_BSD_NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
              "products derived from this software without specific prior written permission")
_MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software")
_MIT_PERSONS = ", and to permit persons to whom the Software is furnished to do so"
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_DISCLAIMED = "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE"
_COMPLIANCE = "you may not use this file except in compliance with the License. You may obtain a copy of the License at"
_AS_IS = ("Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
          "on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.")


def _gnu(name: str, version: str) -> tuple[str, ...]:
    """The notices of a GNU licence: a sentence that names it, and what the licence says to put into each file."""
    return (f"This work is licensed under the GNU {name}, version {version}", f"Licensed under the GNU {name}, version {version}",
            f"Licensed under the GNU {name} v{version}",
            _GNU.format(work="program", name=name, version=version), _GNU_ONLY.format(name=name, version=version))


def _gnu_of_any_version(name: str) -> tuple[str, ...]:
    """Notices without a version, or with one that has no templates: the licence then leaves the choice of version open."""
    return (f"Licensed under the GNU {name}",
            f"you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation")


def _creative_commons() -> dict[str, tuple[str, ...]]:
    kinds = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
             "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
    return {f"CC-{kind}-{version}": (
        f"Licensed under CC {kind} {version}", f"This work is licensed under a Creative Commons {name} {version} {reach} License",
    ) for kind, name in kinds.items() for version, reach in (("4.0", "International"), ("3.0", "Unported"))}


# Public notices by SPDX licence id.
TEMPLATES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0", _COMPLIANCE, _AS_IS,
                   f"Licensed under the Apache License, Version 2.0 (the \"License\"); {_COMPLIANCE} "
                   f"http://www.apache.org/licenses/LICENSE-2.0 {_AS_IS}"),
    "ECL-2.0": ("Licensed under the Educational Community License, Version 2.0",
                f"Licensed under the Educational Community License, Version 2.0 (the \"License\"); {_COMPLIANCE} "
                f"http://www.osedu.org/licenses/ECL-2.0 {_AS_IS}"),
    "MIT": (
        "Released under the MIT License",
        "This project is licensed under the MIT License",
        _MIT,
        f"{_MIT}{_MIT_PERSONS}, subject to the following conditions: The above copyright notice and this permission notice "
        "shall be included in all copies or substantial portions of the Software.",
    ),
    "MIT-0": (f"{_MIT}{_MIT_PERSONS}. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED",),
    "ISC": (
        "Licensed under the ISC License",
        f"{_ISC}, provided that the above copyright notice and this permission notice appear in all copies.",
        f"{_ISC}, provided that the above copyright notice and this permission notice appear in all copies. {_DISCLAIMED}",
    ),
    "0BSD": (f"{_ISC}. {_DISCLAIMED}",),
    # The first sentence is common to both; alone it grants no less than the licence with fewer conditions.
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License", _BSD, f"{_BSD}{_BSD_CONDITIONS}THIS SOFTWARE IS PROVIDED BY"),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License", _BSD_NAMES, f"{_BSD}{_BSD_CONDITIONS}3. {_BSD_NAMES}"),
    "GPL-1.0-or-later": _gnu_of_any_version("General Public License"),
    "LGPL-2.0-or-later": _gnu_of_any_version("Lesser General Public License"),
    "AGPL-1.0-or-later": _gnu_of_any_version("Affero General Public License"),
    "GPL-2.0": _gnu("General Public License", "2"),
    "GPL-3.0": _gnu("General Public License", "3"),
    "LGPL-2.1": (*_gnu("Lesser General Public License", "2.1"),
                 _GNU.format(work="library", name="Lesser General Public License", version="2.1")),
    "LGPL-3.0": (*_gnu("Lesser General Public License", "3"),
                 _GNU.format(work="library", name="Lesser General Public License", version="3")),
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    "MPL-1.1": (f"The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); {_COMPLIANCE}",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
    "EPL-1.0": ("made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution",),
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "made available under the terms of the Eclipse Public License v2.0 which accompanies this distribution",
    ),
    "BSL-1.0": (
        "Distributed under the Boost Software License, Version 1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, "
        "and transmit the Software",
    ),
    "Zlib": ("Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
             "alter it and redistribute it freely, subject to the following restrictions",),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or "
        "as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    ),
    "CC0-1.0": (
        "Licensed under CC0 1.0",
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this "
        "software to the public domain worldwide.",
        "has waived all copyright and related or neighboring rights to this work",
    ),
    **_creative_commons(),
}


def plain_words(text: Column) -> Column:
    return F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")


def _band(shingles: np.ndarray, band: int) -> np.ndarray:
    return mix(shingles + np.uint64(band + 1)) if band % 2 else shingles * np.uint64(2 * band + 0x9E3779B97F4A7C15)


def _with_version(plain: str) -> list[int]:
    """The shingles of a template that hold the whole of a version that it names, by their first words."""
    found = []
    for version in re.finditer(r"(?:\bversion |\bv ?)(\d+(?: \d+)*)\b", plain):
        first, last = plain.count(" ", 0, version.start(1)), plain.count(" ", 0, version.end(1))
        found += range(max(0, last - SHINGLE_WORDS + 1), first + 1)
    return found


class Templates:
    """Templates by window length, each with its shingles, its smallest value in every band, and the shingles with its version."""

    def __init__(self, notices: Mapping[str, tuple[str, ...]]):
        self.by_step: dict[int, list[tuple[str, np.ndarray, np.ndarray, np.ndarray]]] = {}
        for name, texts in notices.items():
            for text in texts:
                plain = re.sub(r"[\W_]+", " ", text.lower()).strip()
                block = next(text_blocks(pa.array([plain])))
                words = words_of(block)
                in_order = shingle_hashes(span_hashes(block.data, words.starts, words.ends), SHINGLE_WORDS)
                found = np.unique(in_order)
                if len(found):
                    smallest = np.array([_band(found, band).min() for band in range(BANDS)])
                    step = 1 << max(0, len(found).bit_length() - 1)
                    version = in_order[[at for at in _with_version(plain) if at < len(in_order)]]
                    self.by_step.setdefault(step, []).append((name, found, smallest, version))


def _tightest(places: np.ndarray, values: np.ndarray) -> tuple[int, int]:
    """The first and last place of the shortest stretch that has every value."""
    missing, last, best = len(np.unique(values)), {}, (int(places[0]), int(places[-1]))
    if missing == len(values):
        return best
    for place, value in zip(places.tolist(), values.tolist(), strict=True):
        last.pop(value, None)
        last[value] = place  # in the order of last places, so the first is where the stretch begins
        if len(last) == missing and place - (first := next(iter(last.values()))) < best[1] - best[0]:
            best = first, place
    return best


def matches(shingles: np.ndarray, bounds: np.ndarray, templates: Templates) -> Iterator[tuple[int, int, int, str, int, float]]:
    """The notices in texts: text, first and last shingle, licence, and how many and which share of the template's are there.

    Text i has the shingles bounds[i]:bounds[i + 1]. Windows are three steps long, start at
    every step of a text and stop at its end. A step is the largest power of two up to the
    template's length, so a template of up to two steps lies whole in a window.
    """
    lengths = np.diff(bounds)
    retrieved: set[tuple[int, int, int, int, int]] = set()
    for step, known in templates.by_step.items() if len(shingles) else ():
        counts = -(-lengths // step)
        ends = np.cumsum(counts)
        row = np.repeat(np.arange(len(lengths)), counts)
        starts = bounds[row] + (np.arange(len(row)) - (ends - counts)[row]) * step
        for band in range(BANDS):
            values = _band(shingles, band)
            lowest = np.minimum.reduceat(values, starts) if step > 1 else values
            marked = np.zeros(1 << 14, bool)  # one look at each window for all templates
            marked[[int(smallest[band]) & 0x3FFF for _, _, smallest, _ in known]] = True
            hits = np.flatnonzero(marked[(lowest & np.uint64(0x3FFF)).astype(np.int64)])
            for place, (_, _, smallest, _) in enumerate(known):
                # A window has the template's value if one of its steps has, and none has a smaller one.
                for at in hits[lowest[hits] == smallest[band]].tolist():
                    text = int(row[at])
                    for start in range(max(int(ends[text] - counts[text]), at - 2), at + 1):
                        if lowest[start : min(start + 3, int(ends[text]))].min() == smallest[band]:
                            retrieved.add((text, int(starts[start]), min(int(starts[start]) + 3 * step, int(bounds[text + 1])), step, place))
    for text, start, end, step, place in sorted(retrieved):
        name, template, _, version = templates.by_step[step][place]
        common = start + np.flatnonzero(np.isin(shingles[start:end], template))
        held = len(np.unique(shingles[common]))
        if 100 * held >= CONTAINED * len(template) and (not len(version) or np.isin(version, shingles[common]).any()):
            yield text, *_tightest(common, shingles[common]), name, held, held / len(template)


def scan(docs: DataFrame, notices: Mapping[str, tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """One row per notice: document id, licence, its first word and the one after its last, and the share found.

    Places count words from 0. Where several windows or templates match at overlapping places,
    the fullest match stands for them.
    """
    known = Templates(notices)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for block in text_blocks(batch.column("plain")):
                words = words_of(block)
                shingles = shingle_hashes(span_hashes(block.data, words.starts, words.ends), SHINGLE_WORDS)
                whole = np.maximum(np.diff(words.bounds) - SHINGLE_WORDS + 1, 0)  # the others reach into the next text
                bounds = np.concatenate(([0], np.cumsum(whole)))
                inside = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], whole)
                hits: dict[int, list] = {}
                for row, first, last, name, held, share in matches(shingles[inside], bounds, known):
                    start = int(bounds[row])
                    hits.setdefault(row, []).append((-held, -share, first - start, last - start + SHINGLE_WORDS, name))
                for row, of_row in hits.items():
                    kept: list = []
                    for _, share, first, end, name in sorted(of_row):
                        if not any(first < b and a < end for a, b, _, _ in kept):
                            kept.append((first, end, name, -share))
                    rows += [(block.first + row, name, first, end, share) for first, end, name, share in sorted(kept)]
            places, names, firsts, ends, shares = zip(*rows, strict=True) if rows else ((),) * 5
            yield pa.record_batch([batch.column("doc_id").take(pa.array(places, pa.int64())), pa.array(names, pa.string()),
                                   pa.array(firsts, pa.int64()), pa.array(ends, pa.int64()), pa.array(shares, pa.float64())],
                                  ["doc_id", "licence", "first_word", "end_word", "contained"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", plain_words(F.col("text")).alias("plain")).mapInArrow(
        found, f"doc_id {kind}, licence string, first_word bigint, end_word bigint, contained double")
