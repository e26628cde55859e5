"""Find licence notices in texts by conditional compression.

Words such as "licensed" mark places worth a look. The block of words around such a place is
compressed on its own, and with each licence template as a raw dictionary. The more a template tells
about the block, the more bytes it saves, and that ranks the templates. The best are then aligned with
the block word by word, until one is confirmed: few words differ, and none that tells licences apart.
Templates that lack such words in the block can't be confirmed and aren't tried.
"""

from __future__ import annotations

import bisect
import functools
import re
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: What the usual short notices call each licence, by SPDX identifier.
_NAMES = (
    ("MIT", "the MIT License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("GPL-2.0", "the GNU General Public License, version 2"),
    ("GPL-3.0", "the GNU General Public License, version 3"),
    ("LGPL-2.1", "the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0"),
    ("EPL-2.0", "the Eclipse Public License, version 2.0"),
    ("BSL-1.0", "the Boost Software License, Version 1.0"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("ISC", "the ISC License"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    *((f"CC-{kind}-4.0", f"CC {kind} 4.0") for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")),
    *((f"CC-{kind}-4.0", f"a Creative Commons {name} 4.0 International License") for kind, name in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
        ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))),
)
_GNU_HEADER = (
    "{} is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as "
    "published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met")
_BSD_CONDITIONS = (
    ": Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution. ")
_BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission. ")
_PROVIDED = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
#: Wordings of licence notices, headers and the openings of licence texts, by SPDX identifier.
TEMPLATES = (
    *((key, f"{verb} under {terms}{name}.") for key, name in _NAMES for verb in ("Licensed", "Released")
      for terms in ("", "the terms of ")),
    *((key, f"This work is licensed under {name}.") for key, name in _NAMES),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, "
                   "REPRODUCTION, AND DISTRIBUTION"),
    *((f"{key}-or-later", _GNU_HEADER.format(what, kind, version)) for what in ("This program", "This library")
      for key, kind, version in (("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser ", "2.1"),
                                 ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3"))),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("BSD-2-Clause", _BSD + _BSD_CONDITIONS + _PROVIDED),
    ("BSD-3-Clause", _BSD + _BSD_CONDITIONS + _BSD_NAMES + _PROVIDED),
    # The opening alone is common to both.
    ("BSD-2-Clause OR BSD-3-Clause", _BSD),
    ("ISC", _ISC),
    ("0BSD", _ISC + ". THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"),
)
#: Share of a template's words that may differ.
MAY_DIFFER = 0.2

_CUE = re.compile(r"licen[sc]e|released under|hereby granted|redistribution and use", re.IGNORECASE)
#: Words and version numbers.
_WORD = re.compile(r"[0-9]+(?:\.[0-9]+)*|[^\W\d_]+")
#: Words of which none may differ: they tell licences apart.
_TELLING = frozenset((
    "license mit apache gnu gpl lesser affero mozilla eclipse boost bsd isc cc by sa nc nd not no non later endorse "
    "advertising sharealike noncommercial noderivatives").split())
_SPDX = re.compile(
    r"SPDX-License-Identifier:[ \t]*(\(?[A-Za-z0-9][A-Za-z0-9.+-]*\)?(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[A-Za-z0-9][A-Za-z0-9.+-]*\)*)*)")


class Notice(NamedTuple):
    license: str
    start: int
    end: int
    saved: float
    differences: str


def _plain(word: str) -> str:
    """Lower case, one spelling of licence, and no .0 at the end of a version."""
    word = re.sub(r"(?:\.0)+$", "", word.lower())
    return word.replace("licence", "license")


@functools.cache
def _templates() -> list[tuple]:
    """Each template's words, those that must occur, and a compressor that knows the template."""
    import zstandard

    prepared = []
    for _, wording in TEMPLATES:
        words = [_plain(x) for x in _WORD.findall(wording)]
        known = zstandard.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        prepared.append((words, frozenset(x for x in words if x in _TELLING or x[0].isdigit()),
                         zstandard.ZstdCompressor(level=3, write_content_size=False, dict_data=known)))
    return prepared


@functools.cache
def _compressor():
    import zstandard

    return zstandard.ZstdCompressor(level=3, write_content_size=False)


def _align(expected: list[str], found: list[str], cue: int) -> tuple[int, int, list[str]] | None:
    """Where the template lies among the words found: the part around the word ``cue`` with the
    fewest differences, and these as -missing and +added. None if they are too many or tell
    another licence."""
    number = {x: i for i, x in enumerate(dict.fromkeys(expected))}
    words = np.array([number.get(x, -1) for x in found])
    step = np.arange(len(found) + 1)
    costs = [np.where(step <= cue, 0, len(expected) + len(found))]
    for word in expected:
        above = costs[-1]
        below = above + 1
        below[1:] = np.minimum(below[1:], np.where(words == number[word], above[:-1], below[1:]))
        costs.append(np.minimum.accumulate(below - step) + step)
    end = at = cue + 1 + int(costs[-1][cue + 1 :].argmin())
    if costs[-1][end] > MAY_DIFFER * len(expected):
        return None
    changed, i = [], len(expected)
    while i:
        if at and expected[i - 1] == found[at - 1] and costs[i][at] == costs[i - 1][at - 1]:
            i, at = i - 1, at - 1
        elif costs[i][at] == costs[i - 1][at] + 1:
            i -= 1
            changed.append("-" + expected[i])
        else:
            at -= 1
            changed.append("+" + found[at])
    if any(x[1:] in _TELLING or x[0] == "-" and x[1].isdigit() for x in changed):
        return None
    return at, end, changed[::-1]


def find_notices(text: str | None) -> list[Notice]:
    """All licence notices of a text in order; positions are in characters, end exclusive. Null and
    empty texts hold none. An SPDX tag gives its whole expression as the licence. ``saved`` is the share
    of the block's compressed size that the template saves; templates that save as much go by their
    order in ``TEMPLATES``."""
    found: list[Notice] = []
    if not text or not _CUE.search(text):
        return found
    places = [x.span() for x in _WORD.finditer(text)]
    words = [_plain(text[a:b]) for a, b in places]
    ends = [b for _, b in places]
    done = 0
    for match in _CUE.finditer(text):
        cue = bisect.bisect_right(ends, match.start())
        if cue < done or cue == len(words):
            continue
        if tag := _SPDX.match(text, max(0, match.start() - len("SPDX-"))):
            done = bisect.bisect_left(ends, tag.end()) + 1
            found.append(Notice(tag[1], tag.start(), tag.end(), 1.0, ""))
            continue
        possible = []
        for index, (expected, needed, informed) in enumerate(_templates()):
            reach = len(expected) * 5 // 4 + 1
            first = max(done, cue - reach)
            if needed.issubset(words[first : cue + reach]):
                possible.append((index, expected, informed, first, cue + reach))
        if not possible:
            continue
        block = " ".join(words[min(x[3] for x in possible) : max(x[4] for x in possible)]).encode()
        alone = len(_compressor().compress(block))
        ranked = sorted((len(x[2].compress(block)), x[0], x) for x in possible)
        for size, index, (_, expected, _, first, last) in ranked:
            if place := _align(expected, words[first:last], cue - first):
                start, end, changed = place
                done = first + end
                found.append(Notice(TEMPLATES[index][0], places[first + start][0], places[done - 1][1], 1 - size / alone, " ".join(changed)))
                break
    return found


_NOTICES = T.ArrayType(T.StructType([
    T.StructField("license", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
    T.StructField("saved", T.DoubleType()), T.StructField("differences", T.StringType())]))


@F.pandas_udf(_NOTICES)
def _notices(texts: pd.Series) -> pd.Series:
    return texts.map(lambda x: [n._asdict() for n in find_notices(x)])


def license_notices(text: str | Column) -> Column:
    """Array of the text's licence notices: license, start, end, saved, differences."""
    return _notices(text)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """(id, license, start, end, saved, differences), one row per notice in ``docs`` (id long, text
    string)."""
    return docs.select(F.col("id").cast("long"), F.explode(license_notices("text")).alias("notice")).select("id", "notice.*")
