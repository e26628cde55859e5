"""Each operator against a plain version of the same rule, on small made-up rows with nulls, empty
texts, repeated rows and extra columns."""

import collections
import math
import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from grumble.llm import benchmark_overlap, fixity, language_id, language_model, licenses, near_text, near_vectors, packing, private_data, quality

WORD = re.compile(r"[^ \t-\r]+")
SYLLABLES = ["an", "ther", "ou", "is", "re", "tion", "ha", "ed", "in", "sh"]


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def invented(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    texts = [None, "", "  \n", "one two", "ONE two", "a\x0bb  c d\n e f g h", "<|endoftext|> 's don't +1 x\0 y"]
    for size in (3, 6, 30, 120, 700):
        for _ in range(6):
            text = invented(rng, size).split()
            texts += [" ".join(text), " ".join(text)]
            for changes in (1, 3, 9):
                edited = list(text)
                for _ in range(changes):
                    edited[rng.randrange(size)] = "new" + str(rng.randrange(99))
                texts.append(" ".join(edited))
    rows = [(i, t, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "id long, text string, size string").repartition(3).cache()


def components(nodes, linked):
    part = {x: x for x in nodes}
    for _ in nodes:
        for a, b in linked:
            part[a] = part[b] = min(part[a], part[b])
    return part


def test_near_duplicates_equal_all_pairs(docs):
    sets = {}
    for key, text, _ in docs.collect():
        own = words(text)
        sets[key] = {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    part = components(sets, linked)
    found = {x.id: (x.n_shingles, x.component_id) for x in near_text.near_duplicates(docs).collect()}
    assert found == {x: (len(sets[x]), part[x]) for x in sets}


def test_near_duplicates_of_nothing(docs):
    assert near_text.near_duplicates(docs.limit(0)).collect() == []


def test_packing_is_a_round_trip(docs):
    rows = packing.pack_documents(docs, longest=64).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for key, text, _ in docs.collect():
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"), 0
        for x in sorted((x for x in rows if x.id == key), key=lambda x: x.start):
            assert (x.start, x.doc_tokens) == (at, len(ids))
            assert x.ids_crc32 == zlib.crc32(ids[at:at + x.length].tobytes())
            at += x.length
        assert at == len(ids)
    sequences = collections.defaultdict(list)
    for x in rows:
        sequences[x.sequence_id].append((x.offset, x.length, x.context))
    for pieces in sequences.values():
        at = 0
        for offset, length, context in sorted(pieces):
            assert offset == at
            at += length
        assert at == context <= 64 and at & (at - 1) == 0


def test_model_scores_equal_plain_counts(docs, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 5000)
    single, double, texts = collections.Counter(), collections.Counter(), {}
    for key, text, _ in docs.collect():
        own = texts[key] = [*words(text), "\0end"]
        if zlib.crc32(str(key).encode()) % 7 != 2:
            single.update(own)
            double.update(zip(own, own[1:]))
    total, prior = single.total(), language_model.PRIOR
    chance = lambda w: (single[w] + 1) / (total + len(single) + 1)
    for x in language_model.score_texts(docs).collect():
        own = texts[x.id]
        score = math.log10(chance(own[0])) + sum(
            math.log10((double[a, b] + prior * chance(b)) / (single[a] + prior)) for a, b in zip(own, own[1:]))
        assert (x.n_tokens, x.n_known, x.train_tokens) == (len(own), sum(w in single for w in own), total)
        assert x.base_score == pytest.approx(sum(math.log10(chance(w)) for w in own))
        assert x.score == pytest.approx(score)


def test_near_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 5)
    rng = np.random.default_rng(3)
    rows, centre = [], rng.normal(size=16)
    for i in range(60):
        near = centre + rng.normal(size=16) * 0.08 * (i % 3)
        rows.append((i, i % 2, [float(x) for x in (near if i % 4 else rng.normal(size=16))]))
    rows += [(60, 0, rows[1][2]), (61, 1, rows[1][2]), (62, None, rows[1][2]), (63, 1, None), (64, 1, [0.0] * 16),
             (65, 1, [float("nan")] * 16), (66, 1, [None] * 16), (67, 1, [])]
    sound = {k: np.array(v) / np.linalg.norm(v) for k, label, v in rows[:62]}
    label = {k: x for k, x, _ in rows}
    linked = [(a, b) for a in sound for b in sound if a < b and label[a] == label[b] and sound[a] @ sound[b] >= 0.98]
    part, links = components(label, linked), collections.Counter(x for pair in linked for x in pair)
    found = near_vectors.near_vectors(spark.createDataFrame(rows, "id long, label int, vector array<double>")).collect()
    assert {tuple(x) for x in found} == {(x, links[x], part[x], x == part[x]) for x in label}


def test_private_data_equals_patterns():
    rng = random.Random(8)
    parts = ["a", "@", ".", "-", " ", "1", "25", "+", "(", "é", "_", "a@b.c", "1.2.3.4", "999.1.1.1", "+1 (555) 555-1234"]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    valid = {"email": lambda x: True, "phone": lambda x: 10 <= sum(c.isdigit() for c in x) <= 15,
             "ip": lambda x: all(int(p) <= 255 for p in x.split("."))}
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 20)))
        expected = {(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, text) if valid[k](m[0])}
        assert {x for x in private_data.find_spans(text) if x[0] in patterns} == expected


def test_masking():
    # Invented card number and token.
    assert private_data.mask_spans('pay 4111 1111 1111 1111, token = "ab12cd34ef"') == 'pay [card], token = "[secret]"'
    assert private_data.mask_spans(None) is None and private_data.mask_spans("") == ""


@pytest.mark.parametrize(("text", "masked"), [
    # Invented numbers and passwords; the IBAN is a published example.
    ("account number: 12345678.", "account number: [account]."),
    ("passport no: X1234567", "passport no: [account]"),
    ("IBAN: DE89 3704 0044 0532 0130 00 at my bank", "IBAN: [account] at my bank"),
    ("iban DE89370400440532013000", "iban [account]"),
    ("IBAN: DE88 3704 0044 0532 0130 00", "IBAN: DE88 3704 0044 0532 0130 00"),
    ("SSN 123-45-6789, Tax ID: 12-3456789", "SSN [account], Tax ID: [account]"),
    ("password: P@ssw0rd2024! for you", "password: [secret] for you"),
    ("token = eyJhbGci1.eyJzdWIi.c2ln", "token = [secret]"),
    ('{"password": "two words", "a": 1}', '{"password": "[secret]", "a": 1}'),
    ("The secret is out, the account is closed and tokenizers2024 split words.",) * 2,
])
def test_announced_identifiers(text, masked):
    assert private_data.mask_spans(text) == masked


def test_benchmark_passages(spark):
    rng = random.Random(2)
    item = invented(rng, 40)
    edited = item[:50] + "XY" + item[53:120] + item[122:]
    rows = [(1, "é. " + item.upper() + " end"), (2, invented(rng, 60)), (3, invented(rng, 20) + edited), (4, None), (5, ""), (6, item[:100])]
    found = benchmark_overlap.benchmark_passages(
        spark.createDataFrame(rows, "id long, text string"), spark.createDataFrame([(7, item), (8, None), (9, "a")], "item_id long, text string")).collect()
    assert {(x.id, x.item_id) for x in found} == {(1, 7), (3, 7), (6, 7)}
    assert next((x.start, x.end, x.edits) for x in found if x.id == 1) == (3, 3 + len(item), 0)


def test_license_wording():
    text = "Some prose. This work is licensed under the GNU General Public License, version 3.\nMore prose"
    notice, = licenses.find_notices(text)
    assert notice.license == "GPL-3.0" and text[notice.start:notice.end].startswith("This work")
    assert licenses.find_notices(text.replace("version 3", "version 4")) == []
    assert licenses.find_notices(None) == [] and licenses.find_notices("a licensed driver") == []


def test_parts_of_benchmark_passages(spark):
    rng = random.Random(5)
    item, other = invented(rng, 90), invented(rng, 60)
    part = item[len(item) // 3:]
    rows = [(1, other + part), (2, item[:-60] + other), (3, other), (4, part[:150] + other + part[-150:])]
    found = benchmark_overlap.benchmark_passages(
        spark.createDataFrame(rows, "id long, text string"), spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert collections.Counter(x.id for x in found) == {1: 1, 2: 1, 4: 2}
    place = next(x for x in found if x.id == 1)
    assert abs(place.start - len(other)) < benchmark_overlap.windows(benchmark_overlap.PART)[1] and place.end == len(other + part)
    assert place.edits <= benchmark_overlap.windows(benchmark_overlap.PART)[0] // 10


@pytest.mark.parametrize(("license", "text"), [
    ("MIT", "This project is licensed under the MIT License."),
    ("Apache-2.0", "This software is licensed under the Apache License, Version 2.0."),
    ("MPL-2.0", "Copyright 2020 A. Person\n\n# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If"),
    ("ISC", "Copyright 2020\nPermission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided"),
])
def test_license_amid_other_words(license, text):
    assert [x.license for x in licenses.find_notices(text)] == [license]


BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

{}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES"""
NAMES = """3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.

"""


@pytest.mark.parametrize(("license", "text"), [
    ("GPL-3.0-or-later", """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    You should have received a copy of the GNU General Public License
    along with this program.  If not, see <https://www.gnu.org/licenses/>."""),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation, Inc."),
    ("Apache-2.0", """                                 Apache License
                           Version 2.0, January 2004
                        http://www.apache.org/licenses/

   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"""),
    ("BSD-2-Clause", BSD.format("")),
    ("BSD-2-Clause", BSD.format("").replace("1.", "*").replace("2.", "*")),
    ("BSD-3-Clause", BSD.format(NAMES)),
    ("MIT", "// SPDX-License-Identifier: MIT\nint x;"),
    ("GPL-2.0-only WITH Linux-syscall-note", "/* SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note */"),
])
def test_published_license_texts(license, text):
    assert [x.license for x in licenses.find_notices(text)] == [license]


def test_audit_finds_damage(spark):
    rows = [(i * 7, f"record {i}", None) for i in range(900)]
    damaged = [(o, "changed" if o == 70 else t, x) for o, t, x in rows if o != 700] + [(5, "extra", None)]
    schema = "offset long, text string, parent string"
    first, second = spark.createDataFrame(rows, schema), spark.createDataFrame(damaged, schema)
    assert {tuple(x) for x in fixity.audit_replica(first, second).collect()} == {(70, "changed"), (700, "missing"), (5, "extra")}
    assert fixity.audit_replica(first, first).collect() == []


def test_declared_language_settles_short_pages(spark):
    known = [("the house and the garden with that " * 5, "en"), ("das haus und der garten mit dem " * 5, "de")]
    tables = language_id.fit_languages(spark.createDataFrame(known, "text string, language string"))
    page = '<html lang="{}"><body>{}</body></html>'
    rows = [(i, "http://a.example.org/", page.format("en", known[0][0])) for i in range(9)]
    rows += [(i, "http://b.example.com/", page.format("de", known[1][0])) for i in range(9, 18)]
    rows += [(18, "http://b.example.com/x", page.format("de", "ok")), (19, None, None)]
    found = {x.id: x.language for x in language_id.identify_languages(spark.createDataFrame(rows, "id long, url string, html string"), tables).collect()}
    assert len(found) == 20 and all(found[i] == ("en" if i < 9 else "de") for i in range(19))


def test_quality_on_labelled_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    found = {x.id: x for x in quality.score_quality(docs, quality.fit_quality(docs)).collect()}
    scores = {key: x.score for key, x in found.items()}
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").collect()
    right = [(scores[x.doc_id] >= 0.3) == bool(x.quality) for x in labels]
    assert sum(right) / len(right) > 0.97
    language = {x.doc_id: x.lang for x in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang").collect()}
    insulting = [found[x.doc_id].abusive for x in labels if x.toxic and x.quality and language[x.doc_id] == "en"]
    assert sum(insulting) / len(insulting) > 0.8
    assert not any(found[x.doc_id].abusive for x in labels if not x.toxic)
    assert quality.fit_quality(docs.limit(0)) is None


def test_pipeline_on_odd_rows(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd_dir)
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() <= docs.count()
    assert corpus_pipeline.run(spark, odd_dir).count() > 0


def test_short_benchmark_items(spark):
    docs = [(1, "é Short\tanswer 42."), (2, "short answer 421"), (3, "ashort answer 42"), (4, "answer"), (5, None), (6, "ü b c ü B c")]
    items = [(1, "short answer 42"), (2, " Short answer 42"), (3, "answer"), (4, "b c"), (5, ""), (6, None)]
    found = benchmark_overlap.benchmark_passages(
        spark.createDataFrame(docs, "id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2, 17, 0), (1, 2, 2, 17, 0), (6, 4, 2, 5, 0), (6, 4, 8, 11, 0)]


@pytest.mark.parametrize("part", [127, 60, 24])
def test_shortest_part_of_a_passage(spark, part):
    rng = random.Random(part)
    item = invented(rng, 90)
    starts = [rng.randrange(len(item) - part) for _ in range(20)]
    rows = [(i, invented(rng, 20) + item[x:x + part] + invented(rng, 20)) for i, x in enumerate(starts)] + [(99, invented(rng, 300))]
    found = benchmark_overlap.benchmark_passages(
        spark.createDataFrame(rows, "id long, text string"), spark.createDataFrame([(7, item)], "item_id long, text string"), part=part)
    assert {x.id for x in found.collect()} == set(range(20))


def test_every_slot_finds_every_pair():
    """With enough slots, pairs just at the threshold always share one."""
    rng = np.random.default_rng(0)
    for _ in range(60):
        size = int(rng.integers(5, 900))
        common, a, b = rng.integers(1, 1 << 63, (3, size), dtype=np.uint64)
        own = (size * 20 // 80) // 2  # of each alone: the union then holds 80 % common ones
        sets = np.concatenate([np.sort(np.concatenate([common, x[:own]])) for x in (a, b)])
        keys = near_text._keys(sets, np.array([0, size + own, 2 * (size + own)]), 80, most=10_000).to_pylist()
        assert set(keys[0]) & set(keys[1])


@pytest.mark.parametrize("size", [1, 2, 3, 4, 6, 8, 10, 16])
def test_filters_of_short_vectors(size):
    """Almost every pair at the threshold shares a filter, and no vector passes very many."""
    rng = np.random.default_rng(size)
    first, noise = rng.normal(size=(2, 300, size))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    noise -= (noise * first).sum(axis=1, keepdims=True) * first
    second = 0.98 * first + np.sqrt(1 - 0.98**2) * noise / np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
    listed = [near_vectors.filters(x / np.linalg.norm(x, axis=1, keepdims=True)) for x in (first, second)]
    assert sum(bool(set(a) & set(b)) for a, b in zip(*map(lambda x: [y.tolist() for y in x], listed))) >= 297
    assert max(map(len, listed[0])) < 3000


def test_vectors_that_share_an_id(spark):
    rows = [(1, 0, [1.0, 0.0]), (1, 0, [0.0, 1.0]), (2, 0, [0.0, 1.0]), (3, 0, [1.0, 0.01]), (4, 0, [-1.0, 0.0])]
    found = near_vectors.near_vectors(spark.createDataFrame(rows, "id long, label int, vector array<double>")).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (3, 1, 1, False), (4, 0, 4, True)]


def test_abuse():
    # Insults made up for the test.
    texts = ["You idiot, you MORON!", "The clown made us laugh.", "A novel. " * 2000 + "stupid idiot", None, "", "fine words"]
    assert quality._abusive.func(pd.Series(texts)).tolist() == [True, False, False, False, False, False]


def test_pages_without_labelled_texts(spark):
    pages = spark.createDataFrame([(1, "http://a.org", "<p>text"), (2, None, None)], "id long, url string, html string")
    empty = spark.createDataFrame([("some text", None)], "text string, language string")
    found = language_id.identify_languages(pages, language_id.fit_languages(empty)).collect()
    assert {(x.id, x.language) for x in found} == {(1, None), (2, None)}
