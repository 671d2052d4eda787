"""Corpus operators against plain restatements of what they compute, on regular and odd rows."""

import os
import random
import re
import textwrap
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from callpulse.llm import (bpe, components, host_rules, jobs, language, licenses, minhash_dedup, packing, suffix_dedup, toxicity, vector_links, window_dedup)

DOCS = "doc_id bigint, text string, lang string, source string, n_words string, component string, key int"


def made_up(seed: int = 3) -> list[str | None]:
    """Made-up texts: nulls, empty and very short ones, copies, near copies, shared passages, periodic and long texts."""
    random_ = random.Random(seed)
    vocabulary = ["".join(random_.choices("abcdeéñßüхо日", k=random_.randint(1, 7))) for _ in range(400)]

    def prose(n: int) -> list[str]:
        return random_.choices(vocabulary, k=n)

    shared = prose(90)
    base = prose(200)
    texts = [None, "", " \t\n ", "one", "One two THREE", "a " * 60, "a " * 30 + "b", "q" * 401, "xyzxy " * 300, "12 34 !!", "<|endoftext|> x"]
    for _ in range(25):
        own = prose(random_.randint(5, 150))
        at = random_.randint(0, len(own))
        texts.append(" ".join(own[:at] + shared[random_.randint(0, 30):random_.randint(40, 90)] + own[at:]))
    for _ in range(15):
        edited = list(base)
        for i in random_.sample(range(200), random_.randint(0, 12)):
            edited[i] = random_.choice(vocabulary)
        texts.append(" ".join(edited))
    texts += [texts[15]] * 3 + ["\n".join(" ".join(prose(6)) for _ in range(10)) + "\n" + " ".join(prose(6000))]
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up(), start=5))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["en", "de", None][i % 3], ["a", "b", None][i % 3], "clash", "clash", i) for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def by_id(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def smallest_reachable(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {i: find(i) for i in ids}


def test_quality_counts(spark, docs, texts, none):
    found = by_id(host_rules.judge(spark, docs))
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        w, seen, lines = words(text), set(), 0
        windows = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        covered = {j for k in range(len(w) - 7) if windows[tuple(w[k:k + 8])] > 1 for j in range(k, k + 8)}
        for line in (text or "").split("\n"):
            if words(line):
                lines += line in seen
                seen.add(line)
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (len(w), sum(map(len, w)), lines, len(covered))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in text or "")
        assert row.base_failed == (len(w) < 20 or 100 * len(covered) > 30 * len(w))
    assert host_rules.judge(spark, none).count() == 0


def test_bad_host_takes_its_documents_along(spark):
    good, bad = " ".join(f"word{i}" for i in range(30)), "too short"
    rows = [(i, bad if i % 10 else good, "en", "junk") for i in range(100)] + [(100 + i, good, "en", f"host{i % 9}") for i in range(200)]
    found = by_id(host_rules.judge(spark, spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")))
    assert not found[0].base_failed and not found[0].kept
    assert all(found[i].kept for i in range(100, 300))


def test_encoding_equals_the_library_and_decodes(spark, docs, texts, none):
    path = jobs.rank_file()
    ranks = bpe.Codec.read(path)
    hashed = bpe.VocabularyHash(ranks)
    assert all(hashed.get(token) == rank for token, rank in ranks.items()) and hashed.get(b"no such token") is None
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for i, row in by_id(bpe.encode_and_decode(spark, docs, path)).items():
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(texts[i] or "")
        assert bytes(row.decoded) == (texts[i] or "").encode()
    assert bpe.encode_and_decode(spark, none, path).count() == 0


def test_packing_places_every_token_once(spark, docs, texts, none):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack(spark, docs, jobs.rank_file(), windows=3).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for i, text in texts.items():
        ids = [x for p in sorted(documents[i], key=lambda p: p.start) for x in np.frombuffer(p.ids, "<u4").tolist()]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert {p.doc_tokens for p in documents[i]} == {len(ids)}
    for group in sequences.values():
        at = 0
        for p in sorted(group, key=lambda p: p.offset):
            assert p.offset == at
            at += len(p.ids) // 4
        assert at <= 2048 and at & (at - 1) == 0  # full, or a power of two: nothing is padded
    assert packing.pack(spark, none, jobs.rank_file()).count() == 0


def test_language_on_held_out_documents(spark, odd, docs, none):
    told = jobs.document_language(spark, odd).join(spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "lang"), "doc_id")
    rows = told.where("held_out AND lang IS NOT NULL AND lang_pred <> 'und'").collect()
    assert rows and sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)
    names, model = language.fit(spark, docs)
    for i, row in by_id(language.predict(spark, docs, names, model)).items():
        assert 0 <= row.score <= 1 and row.lang_pred in ("en", "de", "und")
    assert by_id(language.predict(spark, docs, names, model))[5].lang_pred == "und"
    assert language.fit(spark, none)[0] == [] and language.predict(spark, docs, *language.fit(spark, none)).where("lang_pred <> 'und'").isEmpty()


def test_repeated_byte_strings_go_everywhere(spark, docs, texts, none):
    raw = {i: (t or "").encode() for i, t in texts.items()}
    often = Counter(t[k:k + 400] for t in raw.values() for k in range(len(t) - 399))
    found = by_id(suffix_dedup.remove_strings(spark, docs))
    for i, text in raw.items():
        gone = np.zeros(len(text) + 1, dtype=np.int8)
        for k in range(len(text) - 399):
            if often[text[k:k + 400]] > 1:
                gone[k:k + 400] = 1
        kept = bytes(c for c, g in zip(text, gone) if not g)
        spans = int((np.diff(np.append(0, gone)) == 1).sum())
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans, bytes(found[i].kept)) == (len(text), int(gone.sum()), spans, kept)
    assert sum(r.n_removed for r in found.values()) > 0
    assert suffix_dedup.remove_strings(spark, none).count() == 0


def test_repeated_passages_stay_in_the_first_document(spark, docs, texts, none):
    first = {}
    for i in sorted(texts):
        w = words(texts[i])
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    found = by_id(window_dedup.remove_repeats(spark, docs))
    for i, text in texts.items():
        w = words(text)
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < i for j in range(k, k + 13)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone).encode()
        assert (found[i].n_words, found[i].n_removed, bytes(found[i].kept)) == (len(w), len(gone), kept)
    assert sum(r.n_removed for r in found.values()) > 0
    assert window_dedup.remove_repeats(spark, none).count() == 0


def test_near_duplicates_equal_all_pairs(spark, docs, texts, none):
    sets = {}
    for i, text in texts.items():
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + 4]) for k in range(len(w) - 3)} or ({tuple(w)} if w else set())
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = smallest_reachable(sets, links)
    found = by_id(minhash_dedup.near_duplicates(spark, docs, size=4))
    assert links and {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(s), expected[i]) for i, s in sets.items()}
    assert minhash_dedup.near_duplicates(spark, none).count() == 0


def test_near_duplicates_among_many_texts_on_one_template(spark):
    # made-up texts of 150 common shingles and 20 of their own: 0.789 similar, and 0.809 where two texts share two more
    template = [f"common{i}" for i in range(153)]
    rows = [(i, " ".join(template + [f"pair{i // 2}a", f"pair{i // 2}b"] + [f"own{i}x{k}" for k in range(18)])) for i in range(600)]
    found = by_id(minhash_dedup.near_duplicates(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), size=4))
    assert {i: r.component_id for i, r in found.items()} == {i: i - i % 2 for i in range(600)}


def test_linked_vectors_equal_all_pairs(spark):
    random_ = np.random.default_rng(5)
    centres = random_.normal(size=(12, 16))
    vectors = [(centres[i % 12] + random_.normal(scale=0.22, size=16)).tolist() for i in range(240)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(300 + i, vectors[0], 0) for i in range(5)]
    rows += [(400, None, 0), (401, [0.0] * 16, 0), (402, [float("nan")] * 16, 0), (403, [None] * 16, 0), (404, vectors[0], None), (405, [1.0, 2.0], 0), (406, [2.0, 4.0], 0)]
    found = by_id(vector_links.linked_vectors(spark, spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")), "vec_id")
    usable = [(i, np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if i < 400 or i > 404]
    links = [(a, b) for a, x, la in usable for b, y, lb in usable if a < b and la == lb and len(x) == len(y) and x @ y >= 0.93]
    degree, expected = Counter(i for pair in links for i in pair), smallest_reachable([r[0] for r in rows], links)
    assert links and {i: (r.n_links, r.component_id) for i, r in found.items()} == {i: (degree[i], expected[i]) for i in expected}
    assert vector_links.linked_vectors(spark, spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")).count() == 0


@pytest.mark.parametrize("width, directions", [(64, 64), (768, 6)])
def test_links_found_across_lists(spark, monkeypatch, width, directions):
    """Made-up vectors in pairs just within reach, spread evenly or wide with few directions; lists are split twice."""
    monkeypatch.setattr(vector_links, "LIST_ENTRIES", 60)
    monkeypatch.setattr(vector_links, "FANOUT", 8)
    random_ = np.random.default_rng(11)
    plane = np.linalg.qr(random_.normal(size=(width, directions)))[0].T
    first = random_.normal(size=(600, directions))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    step = random_.normal(size=first.shape)
    step -= (step * first).sum(axis=1, keepdims=True) * first
    second = first + 0.38 * step / np.linalg.norm(step, axis=1, keepdims=True)  # cosine 0.935
    x = np.concatenate([first, second]) @ plane
    found = by_id(vector_links.linked_vectors(spark, spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>, label int")), "vec_id")
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = (x @ x.T >= 0.93).sum(axis=1) - 1
    counted = np.array([found[i].n_links for i in range(len(x))])
    assert (links > 0).all() and (counted <= links).all() and counted.sum() >= 0.9 * links.sum()


def test_components_of_a_long_chain(spark):
    chain = list(range(60))
    random.Random(1).shuffle(chain)
    links = spark.createDataFrame([*zip(chain, chain[1:]), (100, 101), (7, 7)], "a bigint, b bigint")
    assert {r.id: r.component for r in components.connected_components(spark, links).collect()} == {**dict.fromkeys(range(60), 0), 100: 100, 101: 100}
    assert components.connected_components(spark, links.where("a < 0")).isEmpty()


def test_toxicity_on_held_out_documents(spark, sf001):
    data = os.path.join(os.path.dirname(sf001), "sf0.1")
    rows = jobs.toxicity_scores(spark, data).join(spark.read.parquet(f"{data}/labels.parquet"), "doc_id").where("held_out").collect()
    scores, toxic = np.array([r.score for r in rows]), np.array([r.toxic == 1 for r in rows])
    ranks = scores.argsort().argsort()
    assert (ranks[toxic].mean() - (toxic.sum() - 1) / 2) / (~toxic).sum() > 0.85  # area under the curve, learned from some 200 toxic texts
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)


def test_toxicity_without_labels(spark, docs):
    assert toxicity.fit(spark, docs, docs.select("doc_id", F.lit(0).alias("toxic"))) is None
    assert toxicity.predict(spark, docs, None).where("score <> 0").isEmpty()


def test_license_sentences(spark, none):
    # made-up files with notices in the usual forms
    rows = [(1, "Some prose.\nReleased under the MIT License.\nMore."), (2, "# Licensed under the Apache License, Version 2.0 (the \"License\");\n# you may not use this file except in compliance with the License."),
            (3, "Released under the MIT license! Licensed under CC BY-NC 4.0."), (4, "A licence to thrill."), (5, None), (6, "")]
    found = by_id(licenses.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert {i: r.licenses for i, r in found.items()} == {1: ["MIT"], 2: ["Apache-2.0"], 3: ["CC-BY-NC-4.0", "MIT"], 4: [], 5: [], 6: []}
    assert found[2].sentences == ["apache-header", "apache-comply"]
    assert licenses.scan_licenses(none).count() == 0


NOTICES = {
    "MIT": licenses.SENTENCES["mit-grant"] + "\n\n" + licenses.SENTENCES["mit-notice"] + "\n\nTHE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at\n\n"
                  "http://www.apache.org/licenses/LICENSE-2.0",
    "GPL-3.0-or-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, "
                        "either version 3 of the License, or (at your option) any later version.\n\nThis program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
                        "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.",
    "BSD-2-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n\n"
                    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
}
NOTICES["BSD-3-Clause"] = NOTICES["BSD-2-Clause"] + "\n\n3. " + licenses.SENTENCES["bsd-endorse"]


def test_license_notices_wrapped_and_commented(spark):
    # made-up files that start with a standard notice
    cases = [(name, mark, width) for name in NOTICES for mark in ("", "# ", " * ", "// ") for width in (40, 71, 2000)]
    files = []
    for i, (name, mark, width) in enumerate(cases):
        lines = [line for part in NOTICES[name].split("\n\n") for line in [*textwrap.wrap(part, width), ""]]
        files.append((i, "\n".join([f"{mark}Copyright 2020 Some Author", mark, *[mark + line for line in lines], "", "x = 1"])))
    found = by_id(licenses.scan_licenses(spark.createDataFrame(files, "doc_id bigint, text string")))
    assert [(case, found[i].licenses) for i, case in enumerate(cases)] == [(case, [case[0]]) for case in cases]


def test_every_license_rule_fires(spark):
    rules = [(i, "\n".join(licenses.SENTENCES[s] for s in sequence)) for i, (_, sequence) in enumerate(licenses.RULES)]
    found = by_id(licenses.scan_licenses(spark.createDataFrame(rules, "doc_id bigint, text string")))
    assert [found[i].licenses for i, _ in rules] == [[name] for name, _ in licenses.RULES]


def test_common_licenses_are_known(spark):
    # made-up files with one notice each
    notices = {
        "All rights reserved": "Copyright 2020 Some Author. All rights reserved.",
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this file, ...",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
        "CC0-1.0": "Creative Commons Legal Code\n\nCC0 1.0 Universal\n",
        "GPL-2.0-or-later": licenses.SENTENCES["gpl-free"].replace("version 3", "version 2"),
        "AGPL-3.0-or-later": licenses.SENTENCES["gpl-free"].replace("GNU General", "GNU Affero General"),
        "LGPL-3.0-or-later": licenses.SENTENCES["gpl-free"].replace("GNU General", "GNU Lesser General"),
        "BSD-2-Clause": "Copyright 2020 Some Author\nAll rights reserved.\n\n" + NOTICES["BSD-2-Clause"],
    }
    found = by_id(licenses.scan_licenses(spark.createDataFrame(list(enumerate(notices.values())), "doc_id bigint, text string")))
    assert [found[i].licenses for i in range(len(notices))] == [[name] for name in notices]
