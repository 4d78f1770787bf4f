"""The training-data operators against brute-force versions and exact round trips, on rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
import zstandard
from pyspark.sql import functions as F

from bevmart.llm import decontaminate, licenses, lines, mixing, quality, repair, sharding, simhash, tokens, warc
from bevmart.llm.components import smallest_reachable
from bevmart.llm.words import word_hashes

# Columns that operators use or return themselves, which a table may also have.
CLASHING = ("score", "size", "shard", "slot", "copies", "fingerprint", "component_id", "text_hash", "batch", "place", "row", "part", "extra", "held")
SHARED = "This long line stands in many of the documents, word for word."


def words(seed: int, count: int) -> str:
    """Made-up text."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghij"), rng.integers(2, 7))) for _ in range(count))


ROWS = [
    (1, words(1, 80), "b"), (2, words(1, 80) + " end", "b"), (3, words(3, 60), "a"), (4, None, "a"), (5, "", None),
    (6, words(6, 30_000), "c"), (7, words(7, 50), "c"), (7, words(7, 50), "c"), (None, words(8, 40), "a"),
    (10, " \n\t ", "b"), (11, f"one\n{SHARED}\ntwo\n{SHARED.upper()} ", "a"), (12, SHARED, "a"), (13, f" {SHARED}\n", "b"),
    (14, f"{SHARED}\n\n", None), (15, f"x\n{SHARED}", "c"), (16, "Élan  vital \n 中文 text", "a"), (17, "word", "b"),
]


@pytest.fixture(scope="module")
def docs(spark):
    made = spark.createDataFrame(ROWS, "doc_id long, text string, source string")
    return made.withColumns({name: F.lit("x") for name in CLASHING}).repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def test_permutation_is_a_bijection(spark):
    for rows in (1, 2, 3, 7, 100, 4099):
        places = spark.range(rows).select(sharding.permuted(F.col("id"), rows, seed=5)).toPandas().iloc[:, 0]
        assert sorted(places) == list(range(rows))


def test_shards_are_even_and_slots_have_no_gaps(docs, nothing):
    found = sharding.shard_documents(docs, shards=4).toPandas()
    slots = found.groupby("shard")["slot"].apply(sorted)
    assert len(found) == len(ROWS) and all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    sizes = Counter((len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for _, t, _ in ROWS)
    assert Counter(zip(found["size"], found["text_crc32"])) == sizes
    again = sharding.shard_documents(docs.repartition(5), shards=4).toPandas()
    order = ["doc_id", "shard", "slot"]
    assert found.sort_values(order)[order].values.tolist()[:-1] == again.sort_values(order)[order].values.tolist()[:-1]
    assert sharding.shard_documents(nothing, shards=4).count() == 0


def test_mix_takes_each_source_near_its_target(spark):
    rows = [(i, words(i, 20 + i % 50), "abcd"[min(i % 9, 3)]) for i in range(900)]
    found = mixing.plan_mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1, 2, 3)).toPandas()
    total = found["size"].sum()
    by = found.assign(taken=found["copies"] * found["size"]).groupby("source").agg(
        taken=("taken", "sum"), target=("target", "first"), size=("source_size", "first"))
    assert abs(by["target"].sum() - total) < 1e-6 * total
    assert (by["target"] <= 3 * by["size"] + 1e-6).all() and (abs(by["taken"] - by["target"]) <= 70).all()
    assert found["copies"].between(0, 3).all()
    # a to c are small: b and c reach three times their size, and the rest is shared between a (weight 1) and d (1).
    assert np.allclose(by.loc[["b", "c"], "target"], 3 * by.loc[["b", "c"], "size"])


def test_mix_handles_odd_rows(docs, nothing):
    plan = mixing.plan_mix(docs).toPandas()
    assert len(plan) == len(ROWS)
    assert sorted(plan["size"]) == sorted(len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for _, t, _ in ROWS)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    size = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    drawn = Counter()
    for r in plan.itertuples():
        drawn[r.source if isinstance(r.source, str) else None, r.size] += r.copies
    assert Counter((r.source, size(r.text)) for r in mixed.collect()) == drawn
    assert mixing.plan_mix(nothing).count() == 0 and mixing.mix(nothing).count() == 0


def test_mix_draws_rows_without_ids_one_by_one(spark):
    # Half of the rows have no id, the others share one.
    rows = [(None if i % 2 else 7, words(i, 20 + i % 50), "abc"[i % 3], i) for i in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, n int")
    plan = mixing.plan_mix(frame).toPandas()
    mixed = mixing.mix(frame).toPandas()
    assert len(mixed) == plan["copies"].sum()
    taken = mixed["text"].str.split().str.len().groupby(mixed["source"]).sum()
    assert (abs(taken - plan.groupby("source")["target"].first()) <= 70).all()
    by_row = mixed.groupby(["source", "n"]).size().reindex([(s, i) for _, _, s, i in rows], fill_value=0)
    assert (by_row.groupby("source").max() - by_row.groupby("source").min() <= 1).all()
    assert sorted(mixing.mix(frame.repartition(5)).toPandas()["n"]) == sorted(mixed["n"])


def test_licences_by_their_sentences(spark, docs, nothing):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
    rows = [(1, mit), (2, "a | table |\nLicensed under the Apache License, Version 2.0."), (3, "Released under the MIT License. All rights reserved."),
            (4, "The licence of poets."), (5, mit.split("\n\n")[1]), (6, None)]
    found = {r.doc_id: (r.licenses, r.unexplained) for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (["MIT"], 0), 2: (["Apache-2.0"], 0), 3: (["MIT", "all-rights-reserved"], 0), 4: ([], 0), 5: ([], 1), 6: ([], 0)}
    assert licenses.find_licenses(docs).where("licenses = array()").count() == len(ROWS)
    assert licenses.find_licenses(nothing).count() == 0
    assert all(any(a in s for a in licenses.ANCHORS) for _, s in licenses.SENTENCES)


def test_licence_headers_as_published(spark):
    headers = [
        ("MIT", "// SPDX-License-Identifier: MIT\npragma solidity ^0.8.0;\n"),
        ("Apache-2.0", "/* SPDX-License-Identifier: Apache-2.0 */\n\nint x;"),
        ("GPL-3.0-only", "# SPDX-License-Identifier: GPL-3.0-only"),
        ("GPL-2.0-only", "<!-- SPDX-License-Identifier: GPL-2.0-only -->\n<a/>"),
        ("MPL-2.0", """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""),
        ("GPL-2.0-or-later", """# This program is free software; you can redistribute it and/or
# modify it under the terms of the GNU General Public License
# as published by the Free Software Foundation; either version 2
# of the License, or (at your option) any later version."""),
        ("GPL-3.0-or-later", """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""),
        ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""),
        ("ISC", """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""),
        ("BSD-3-Clause", """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""),
    ]
    frame = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(headers)], "doc_id long, text string")
    found = {r.doc_id: (r.licenses, r.unexplained) for r in licenses.find_licenses(frame).collect()}
    assert found == {i: ([name], 0) for i, (name, _) in enumerate(headers)}


def test_wrapped_notices_without_another_licence_word(spark):
    rows = [(1, "# All rights\n# reserved."), (2, "This work is dedicated to the public\n * domain under CC0 1.0."), (3, "All  rights  reserved")]
    found = {r.doc_id: r.licenses for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ["all-rights-reserved"], 2: ["CC0-1.0"], 3: ["all-rights-reserved"]}


def test_every_known_licence_sentence_is_found(spark):
    frame = spark.createDataFrame([(i, f"Some words. {s.capitalize()}.") for i, (_, s) in enumerate(licenses.SENTENCES)], "doc_id long, text string")
    found = {r.doc_id: r.sentences for r in licenses.find_licenses(frame).collect()}
    assert found == {i: [name] for i, (name, _) in enumerate(licenses.SENTENCES)}


def test_archives_round_trip(spark, nothing):
    pages = [(3, "http://a/1", "<p>same</p>"), (1, "http://a/2", "<p>same</p>"), (2, None, None), (4, "u", ""), (5, "x: y", "é" * 300_000),
             (5, "x: y", "é" * 300_000), (None, "http://n", "<p>same</p>"), (6, "http://c", "\r\n\r\nWARC/1.1\r\n")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumns({n: F.lit(1) for n in ("sum", "n", "response_id")})
    found = warc.archived(frame)
    first = {}
    for i, _, html in pages:
        first[html or ""] = min(x for x in (first.get(html or ""), i) if x is not None)
    sha = lambda b: base64.b32encode(hashlib.sha1(b).digest()).decode()
    expected = Counter()
    for i, url, html in pages:
        payload = (html or "").encode()
        revisit = first[html or ""] != i
        expected[i, url, "revisit" if revisit else "response", first[html or ""] if revisit else None, len(payload), sha(payload), None if revisit else payload] += 1
    assert Counter(tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in found.collect()) == expected
    empty = nothing.select(F.col("doc_id").alias("page_id"), F.lit("").alias("url"), F.col("text").alias("html"))
    assert warc.archived(empty).count() == 0


def test_bundle_reads_one_record_and_as_plain_zstandard():
    bundle = warc.Bundle(frame_bytes=100)
    records = {str(i): (f"record {i} " * (i + 1)).encode() for i in range(30)}
    for name, record in records.items():
        bundle.add(name, record)
    content = bundle.close()
    reader = warc.BundleReader(content)
    assert reader.record("17") == records["17"] and list(reader) == list(records.values()) and len(reader.sizes) > 5
    assert zstandard.ZstdDecompressor().stream_reader(content, read_across_frames=True).read() == b"".join(records.values())


@pytest.mark.parametrize("min_docs,batches", [(5, 4), (2, 1)])
def test_common_lines_stay_in_the_last_document_only(docs, nothing, min_docs, batches):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(list)
    for i, text, _ in ROWS:
        for k in {key(x) for x in (text or "").split("\n")}:
            holders[k].append(-1 if i is None else i)
    expected = Counter()
    for i, text, _ in ROWS:
        every = (text or "").split("\n")
        gone = lambda x: len(key(x)) >= 40 and len(holders[key(x)]) >= min_docs and max(holders[key(x)]) != (-1 if i is None else i)
        kept = [x for x in every if not gone(x)]
        expected[i, len(every), len(every) - len(kept), "\n".join(kept)] += 1
    found = lines.drop_common_lines(docs, min_docs=min_docs, batches=batches)
    assert Counter(map(tuple, found.collect())) == expected
    assert lines.drop_common_lines(nothing).count() == 0


def _simhash(text: str | None, n: int) -> int:
    tokens_ = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(tokens_[i:i + n]) for i in range(max(1, len(tokens_) - n + 1))] if tokens_ else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_near_duplicates_against_all_pairs(spark, docs, nothing, monkeypatch):
    base = words(50, 300)
    near = [(100 + i, base.replace(base.split()[i * 7], "changed", 1), "a") for i in range(25)]
    rows = [r for r in ROWS if r[1] is None or len(r[1]) < 10_000] + near
    prints = [_simhash(t, 4) for _, t, _ in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(rows))]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in set(group)}
    expected = Counter((r[0], p, least[g]) for r, p, g in zip(rows, prints, group))
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("fingerprint", F.lit("x"))
    for cell in (4096, 4):  # the smaller one cuts crowded cells into chunks
        monkeypatch.setattr(simhash, "CELL_ROWS", cell)
        found = simhash.near_duplicates(frame, words=4, distance=4).collect()
        assert Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in found) == expected
    kept = simhash.without_near_duplicates(frame, words=4, distance=4)
    assert kept.columns == frame.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(least[g] for g in set(group))
    assert simhash.near_duplicates(nothing, 4, 4).count() == 0 and simhash.without_near_duplicates(nothing, 4, 4).count() == 0


def test_one_row_of_each_group_stays_without_ids(spark):
    rows = [(None, words(1, 90), 1), (None, words(1, 90), 2), (None, words(2, 90), 3), (5, words(2, 90), 4), (6, words(3, 90), 5), (6, words(3, 90), 6), (6, words(4, 90), 7)]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, n int"), words=4, distance=4)
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(None, rows[0][1]), (5, rows[3][1]), (6, rows[4][1]), (6, rows[6][1])])


def test_bit_counts_never_exceed_the_distance():
    a, b = np.random.default_rng(2).integers(0, 1 << 63, (2, 10_000), dtype=np.uint64)
    assert (np.bitwise_count(simhash._embedded(a) ^ simhash._embedded(b)) <= np.bitwise_count(a ^ b)).all()


def test_fingerprint_of_a_very_long_text():
    text = words(9, 70_000)
    assert simhash._fingerprint(text, 4) % (1 << 64) == _simhash(text, 4)


def test_more_blocks_find_the_same_links(spark, monkeypatch):
    rng = np.random.default_rng(4)
    prints = rng.integers(0, 1 << 63, 400, dtype=np.int64)
    for flips in range(1, 7):  # each fingerprint again, with so many bits changed
        changed = [int(sum(1 << int(b) for b in rng.choice(63, flips, replace=False))) for _ in range(50)]
        prints = np.append(prints, prints[:50] ^ np.array(changed, dtype=np.int64))
    prints = np.unique(prints)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    expected = {frozenset(np.flatnonzero(row).tolist()) for row in np.linalg.matrix_power(near.astype(float), 8) > 0}
    frame = spark.createDataFrame([(int(p),) for p in prints], "fingerprint long")
    for blocks in (6, 9):
        monkeypatch.setattr(simhash, "blocks_for", lambda count, distance: blocks)
        nodes = frame.select("fingerprint", F.col("fingerprint").alias("value"))
        groups = {}
        for row in smallest_reachable(nodes, "fingerprint", "value", simhash.near_prints(frame, 4)).collect():
            groups.setdefault(row.smallest, set()).add(int(np.searchsorted(prints, row.fingerprint)))
        assert {frozenset(g) for g in groups.values()} == expected


def test_comparisons_grow_far_slower_than_the_corpus():
    few, many = (simhash.comparisons(n, 4, simhash.blocks_for(n, 4)) for n in (10**8, 10**11))
    assert many < 30 * few  # for a thousand times the fingerprints
    # The expected number is what random fingerprints show.
    points = simhash._embedded(np.random.default_rng(6).integers(0, 1 << 64, 200_000, dtype=np.uint64))
    for blocks in (6, 7):
        met = sum(int((sizes * (sizes - 1)).sum()) for sizes in (np.unique(points & mask, return_counts=True)[1] for mask in simhash._grids(4, blocks)))
        assert 0.7 < met / len(points) / simhash.comparisons(len(points), 4, blocks) < 1.4


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, 101), (102, 101)]
    nodes = spark.createDataFrame([(i, -i) for i in [*range(61), 100, 101, 102, 500]], "node long, value long")
    found = smallest_reachable(nodes, "node", "value", spark.createDataFrame(chain, "a long, b long")).collect()
    assert {r.node: r.smallest for r in found} == {**{i: -60 for i in range(61)}, 100: -102, 101: -102, 102: -102, 500: -500}


TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no folder with the tokenizer")


@needs_tokenizer
def test_token_files_round_trip(docs, nothing, monkeypatch):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(TOKENIZER)
    at, expected = 0, []
    for i, text, _ in sorted(ROWS, key=lambda r: -1 if r[0] is None else r[0]):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((i, at, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        at += len(ids)
    assert sorted(map(tuple, tokens.encoded(docs, TOKENIZER, end=2).collect()), key=lambda r: r[1]) == expected
    assert tokens.encoded(nothing, TOKENIZER, end=2).count() == 0


@needs_tokenizer
def test_word_encoder_equals_the_tokenizer():
    from tokenizers import Tokenizer

    plain, own = Tokenizer.from_file(TOKENIZER), tokens.WordEncoder(TOKENIZER)
    texts = ["", " ", "  a", "a  b", "a   b", "a \n b", "a\n b\n\n  c ", "it's  I'll", "x\x00y z", " lead", "trail ", "  é　 b", "<|endoftext|> a <|endoftext|>", "Ġ Ġa", "a\t b"]
    for _ in range(2):
        assert [np.frombuffer(x, "<u2").tolist() for x in own.encode(texts)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_grammar_compression_is_exact_and_reads_any_stretch():
    rng = np.random.default_rng(3)
    phrase = rng.integers(3, 500, 40)
    documents = [np.concatenate([phrase[a:a + 12] for a in rng.integers(0, 28, n)] + [[7] * (n % 9), [2]]) for n in rng.integers(0, 60, 80)]
    ids = np.concatenate(documents)
    packed, head = repair.from_bytes(repair.to_bytes(repair.pack(ids, np.array([len(d) for d in documents]), 500, end=2), {"a": 1}))
    assert head == {"a": 1} and len(packed.rules) > 20 and len(packed.symbols) < len(ids) / 2
    assert packed.expand(0, len(packed.symbols)).tolist() == ids.tolist()
    for start in range(0, len(ids) - 50, 997):
        assert packed.ids_between(start, start + 50).tolist() == ids[start:start + 50].tolist()
    assert (packed.lengths > 1).all() and packed.doc_symbols.sum() == len(packed.symbols)


def test_quality_model_learns_and_scores_odd_rows(spark, docs, nothing):
    # Made-up texts: label 0 is shouting or one word over and over.
    good = [(i, words(i, 40), 1) for i in range(200)]
    bad = [(200 + i, (words(i, 40).upper() if i % 2 else "spam " * 40), 0) for i in range(80)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    model = quality.fit_quality(rows.drop("quality"), rows.select("doc_id", "quality"))
    score = lambda frame: frame.select("doc_id", quality.quality_score(F.col("text"), model).alias("s"))
    fresh = spark.createDataFrame([(i, words(1000 + i, 30), 1) for i in range(50)] + [(50 + i, words(2000 + i, 30).upper(), 0) for i in range(50)], "doc_id long, text string, y int")
    assert all((r.s >= 0.5) == (r.doc_id < 50) for r in score(fresh).collect())
    assert score(docs).where("s between 0 and 1").count() == len(ROWS) and score(nothing).count() == 0
    alone = quality.fit_quality(nothing, rows.select("doc_id", "quality"))
    assert alone.score("anything") == alone.score(None) == pytest.approx(0.5)


def test_benchmark_passages_with_exchanged_words(spark, docs, nothing, monkeypatch):
    items = [(i, words(900 + i, 25)) for i in range(12)] + [(50, None), (51, ""), (52, "one two")]
    benchmark = spark.createDataFrame(items, "item_id long, text string").withColumn("doc_id", F.lit(1))
    rows, expected = [], set()
    for i in range(12):
        held = items[i][1].split()
        held[i % 5::6] = ["other"] * len(held[i % 5::6])
        rows.append((i, words(i, 200) + ", " + " ".join(held).upper() + "! " + words(i + 1, 100)))
        expected.add((i, i))
    expected.add((102, 52))
    rows += [(100, " ".join(items[0][1].split()[:8])), (101, None), (102, "one two")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("item_id", F.lit("x"))
    for chars in (decontaminate.PASS_CHARS, 500):  # the smaller one takes several passes
        monkeypatch.setattr(decontaminate, "PASS_CHARS", chars)
        found = decontaminate.contaminated(frame, benchmark).collect()
        assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected)
    kept = decontaminate.without_benchmark(frame, benchmark)
    assert kept.columns == frame.columns and {r.doc_id for r in kept.collect()} == {100, 101}
    assert decontaminate.without_benchmark(docs, benchmark).count() == len(ROWS)
    assert decontaminate.contaminated(nothing, benchmark).count() == 0 and decontaminate.contaminated(frame, benchmark.where("false")).count() == 0


def test_word_hashes_know_words_only():
    found = word_hashes("Foo, bar\nfoo-BAR é" + "x" * 2_000_000 + " bar")
    assert len(found) == 6 and found[0] == found[2] and found[1] == found[3] == found[5] and len(word_hashes(None)) == 0


def test_words_are_the_same_in_capitals():
    text = "Élan, «straße» über señor… ça—été ΟΔΟΣ"
    assert word_hashes(text).tolist() == word_hashes(text.upper()).tolist() and len(word_hashes(text)) == 7
    assert word_hashes(text).tolist() == word_hashes("élan straße über señor ça été οδος").tolist()


def test_long_words_count_to_their_end():
    long = "x" * 2_500_000
    found = word_hashes(f"a {long}y {long}z {long}Y b")
    assert len(set(found.tolist())) == 4 and found[1] == found[3] and found[4] == word_hashes("b")[0]


def test_characters_are_words_in_scripts_without_blanks():
    assert word_hashes("他说abc。").tolist() == [word_hashes(x)[0] for x in ("他", "说", "abc")]
    assert len(word_hashes("ひらがな")) == 4 and len(word_hashes("한국어 문장")) == 2


@pytest.mark.parametrize("item,text,held", [
    ("one two three four", "zero ONE two, three four five", True), ("one two three four", "one two other four", False),
    *[("a b c d e", " ".join(["x", *["other" if i == at else w for i, w in enumerate("abcde")], "y"]), True) for at in range(5)],
    ("a b c d e", "a other c other e", False), ("word", "a word", True), ("word", "words", False),
    ("今天天气很好我们去公园散步吧", "他说：今天天气很好，我们去公园散步吧。", True),
])
def test_short_benchmark_items(item, text, held):
    assert bool(decontaminate.Benchmark([(1, item)], 13, 0.8).overlaps(text, 13, 0.8)) == held


def test_benchmark_passage_in_accented_capitals(spark):
    passage = "À l'été, l'élève préféré répète où déjà près des forêts dorées naît une légère fumée bleutée"
    frame = spark.createDataFrame([(1, f"Some text before. {passage.upper()}! And after."), (2, "Some other text.")], "doc_id long, text string")
    found = decontaminate.contaminated(frame, spark.createDataFrame([(7, passage)], "item_id long, text string"))
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(1, 7)]


def test_benchmark_rows_go_without_ids(spark):
    passage = words(950, 30)
    rows = [(None, f"start {passage} end"), (None, words(951, 50)), (4, passage), (4, words(952, 50))]
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = decontaminate.without_benchmark(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert {(r.doc_id, r.text) for r in kept.collect()} == {rows[1], rows[3]}


def test_a_later_batch_uses_the_stored_runs(docs, scratch):
    """Made-up months: what the second loses equals what it loses in one run over both."""
    first, second = docs.where("doc_id < 13"), docs.where("doc_id >= 13 OR doc_id IS NULL")
    lines.drop_common_lines(first, min_docs=4, batches=2, runs_folder=scratch).count()
    later = lines.drop_common_lines(second, min_docs=4, batches=2, runs_folder=scratch)
    whole = lines.drop_common_lines(docs, min_docs=4).where("doc_id >= 13 OR doc_id IS NULL")
    assert sorted(map(str, later.collect())) == sorted(map(str, whole.collect()))
    assert later.where("n_dropped > 0").count() > 0


def test_many_shared_lines_in_one_text(spark):
    text = "\n".join(f"made-up line number {n} of a very long text that is shared" for n in range(100_000))
    found = lines.drop_common_lines(spark.createDataFrame([(i, text) for i in range(5)], "doc_id long, text string"))
    assert sorted((r.doc_id, r.n_dropped) for r in found.select("doc_id", "n_dropped").collect()) == [(i, 100_000 * (i < 4)) for i in range(5)]


def test_licences_with_names_and_expressions(spark):
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution.
"""
    later = "you can redistribute it and/or modify it under the terms of the GNU {} General Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    texts = [
        (["BSD-3-Clause"], bsd + "3. Neither the name of Example Inc. nor the names of its contributors may be used to\nendorse or promote products derived from this software without specific prior written permission."),
        (["BSD-3-Clause"], bsd + "3. The name of the author may not be used to endorse or promote products derived from this software without permission."),
        (["BSD-2-Clause"], bsd),
        (["GPL-2.0"], "# SPDX-License-Identifier: GPL-2.0\nimport os"), (["GPL-2.0-or-later"], "/* SPDX-License-Identifier: GPL-2.0-or-later */"),
        (["BSD-3-Clause"], "SPDX-License-Identifier: BSD-3-Clause."), (["MIT OR Apache-2.0"], "<!-- SPDX-License-Identifier: MIT OR Apache-2.0 -->"),
        (["(GPL-2.0-only WITH Linux-syscall-note) OR MIT"], "// SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT"),
        (["MIT"], "This project is licensed under the MIT License - see the LICENSE file for details."),
        (["LGPL-2.1-or-later"], f"This library is free software; {later.format('Lesser', '2.1')}"), (["AGPL-3.0-or-later"], later.format("Affero", "3")),
        (["EPL-2.0"], "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
        (["Unlicense"], "This is free and unencumbered software released into the public domain."),
        (["Zlib"], "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:"),
    ]
    found = licenses.find_licenses(spark.createDataFrame([(n, text) for n, (_, text) in enumerate(texts)], "doc_id long, text string"))
    assert {r.doc_id: r.licenses for r in found.collect()} == {n: names for n, (names, _) in enumerate(texts)}
