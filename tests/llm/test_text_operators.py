"""Fingerprints, near duplicates, spans and quality against brute force on small tables."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import near_duplicates
from starloom.llm.edits import fingerprint_edits
from starloom.llm.licences import find_licences, full_texts
from starloom.llm.near_duplicates import _shared_prefixes, near_duplicate_groups
from starloom.llm.personal_data import find_disguised, find_personal_data, find_plain, without_personal_data
from starloom.llm.prefix_hashes import PrefixHashes
from starloom.llm.quality import score_quality
from starloom.llm.secret_tagger import SecretTagger, _marginals, tokens_of
from starloom.llm.secrets import find_known, find_long, find_secrets
from starloom.llm.shingle_sets import CLASS_BITS, linked_sets, prefix_keys, spare_prefixes
from starloom.llm.words import word_hashes


def test_words_are_split_and_hashed_like_a_pattern_does():
    texts = ["a bc  A", None, "", "\x0b\x1c é", "bc", "x" * 5000]
    got = []
    for _, hashes, bounds in word_hashes(pa.array(texts)):
        got += [hashes[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    want = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    assert [len(g) for g in got] == [len(w) for w in want]
    assert got[0][0] == got[0][2] and got[0][1] == got[4][0]
    assert len({h for g in got for h in g}) == 5


def test_prefix_hashes_find_common_extensions():
    a, b = PrefixHashes("xxabcdé😀q"), PrefixHashes("abcdé😀z")
    assert a.common_extension(2, b, 0) == 6
    assert a.span(2, 8) == b.span(0, 6) != b.span(1, 7)
    assert PrefixHashes("").common_extension(0, b, 0) == 0


def test_fingerprints_respond_to_edits(documents, texts, no_documents):
    rows = fingerprint_edits(documents).collect()
    order = sorted(((r[0], r[1] or "") for r in texts), key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    want = []
    for i, (doc_id, text) in enumerate(order):
        cut = len(text) // 3
        edited = text[: len(text) - cut] + order[(i + 1) % len(order)][1][:cut]
        want.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest()))
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.n_chars, r.edited_sha256)) for r in rows)
    marks = {r.doc_id: r.fingerprint for r in rows}
    assert marks[1] == marks[20] != marks[21]
    assert all(0 <= v <= 1 for r in rows for v in (r.near_edited, r.near_next))
    assert np.mean([r.near_edited - r.near_next for r in rows if r.n_chars > 200 and r.doc_id != 3]) > 0.2
    assert fingerprint_edits(no_documents).count() == 0


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_SHINGLES, 1_000])
def test_near_duplicates_equal_brute_force(spark, documents, texts, no_documents, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    draw = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    more = []
    for i in range(60):  # chains of close copies, around the threshold
        text = base[: 120 - i // 3]
        for _ in range(i % 7):
            text[draw.randrange(len(text))] = f"new{draw.random()}"
        more.append((100 + i, " ".join(text), "s", "", 0))
    rows = [r for r in texts if r[0] is not None] + more
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc_id] = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 90 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = near_duplicate_groups(spark.createDataFrame(rows, documents.schema), words=3, percent=90).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(s), root[i]) for i, s in sets.items()}
    assert near_duplicate_groups(no_documents).count() == 0


def test_linked_sets_share_more_prefixes_than_both_may_leave_out():
    draw = np.random.default_rng(2)
    for n in [*range(1, 60), 100, 333, 1000, 4000]:
        x = np.sort(draw.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2))
        for percent, removed in [(90, 0), (90, n // 20), (90, n // 10), (80, n // 10), (80, n // 5)]:
            added = max(0, int((100 * (n - removed) - percent * n) / percent))
            y = np.sort(np.concatenate([draw.permutation(x)[removed:], draw.integers(0, 1 << 63, added, dtype=np.uint64)]))
            if len(set(linked_sets([x, y], percent))) == 1 and not np.array_equal(x, y):
                equal = np.intersect1d(prefix_keys(x, percent), prefix_keys(y, percent)) % np.uint64(1 << CLASS_BITS)
                spare = spare_prefixes(percent)
                assert any(np.sum(equal == c) > 2 * spare[int(c)] for c in equal), (n, percent, removed)


def test_shared_prefixes_are_found_across_batches():
    rows = sorted([(1, 5), (2, 5), (2, 6), (2, 6), (3, 1), (4, 1), (4, 1), (4, 2), (4, 3), (5, 9), (5, 9), (6, 1), (6, 2)])
    want = {(p, s) for p, s in rows if len({b for a, b in rows if a == p}) > 1}
    for size in range(1, len(rows) + 1):
        parts = [rows[i : i + size] for i in range(0, len(rows), size)]
        batches = [pa.RecordBatch.from_arrays([pa.array([s for _, s in x]), pa.array([p for p, _ in x])], ["set_id", "prefix"]) for x in parts]
        got = [(r["prefix"], r["set_id"]) for b in _shared_prefixes(iter(batches)) for r in b.to_pylist()]
        assert sorted(got) == sorted(want), size


def test_personal_data_plain_and_disguised(documents, texts, no_documents, spark):
    # Addresses and numbers made up for the test.
    text = "Mail a.b@c.example, x@@y.z; 1.2.3.4.5 and 300.1.1.1 call +1 (200) 555-0100, card 4111 1111-1111 1111."
    assert sorted(text[a:b] for _, a, b in find_plain(text)) == ["+1 (200) 555-0100", "1.2.3.4", "4111 1111-1111 1111", "a.b@c.example"]
    hidden = "é write jo at mail dot example or ｍax＠mail.example, meet at end.The"
    assert [hidden[a:b] for _, a, b in find_disguised(hidden, [])] == ["jo at mail dot example", "ｍax＠mail.example"]
    table = spark.createDataFrame([(1, text), (2, None), (2, None), (3, "")], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_email, r.n_ip, r.n_card, r.n_phone) for r in find_personal_data(table).collect()) == [(1, 1, 1, 1, 1), (2, 0, 0, 0, 0), (2, 0, 0, 0, 0), (3, 0, 0, 0, 0)]
    clean = {r.doc_id: r.text for r in without_personal_data(table).collect()}
    assert clean[1].startswith("Mail <EMAIL>, x@@y.z; <IP>.5") and clean[2] is None
    assert without_personal_data(documents).count() == len(texts)
    assert find_personal_data(no_documents).count() == 0


def test_secrets_known_and_tagged(spark, no_documents):
    # Credentials made up for the test.
    draw = random.Random(3)
    rows = []
    for i in range(300):
        words = [draw.choice(["alpha", "stone", "river", "12.5", "2019-04-02", "Paper,"]) for _ in range(90)]
        if i % 2:
            words[40:41] = ["token", "=", f'"{draw.getrandbits(160):040x}"']
        rows.append((i, " ".join(words)))
    tagger = SecretTagger.fit([t for _, t in rows], [find_known(t) for _, t in rows])
    text = rows[0][1] + ' credential = "k3j9x0q8z7w61v5u4t3s20r1q0p9o84n7m6l5k42" river'
    assert [text[a:b] for a, b in tagger.find(text)] == ["k3j9x0q8z7w61v5u4t3s20r1q0p9o84n7m6l5k42"]
    features = tokens_of(text)[2]
    scores = tagger.weights[features].sum(axis=1)
    assert np.array_equal(tagger.tags(features), tagger._best(scores, False, False))  # cutting at safe words loses nothing
    found = {r.doc_id: r for r in find_secrets(spark.createDataFrame([*rows, (999, None)], "doc_id long, text string")).collect()}
    assert all((r.n_assign, r.n_hex) == ((1, 1) if i % 2 and i < 300 else (0, 0)) for i, r in found.items())
    assert find_secrets(no_documents).count() == 0


def test_quality_is_learned_from_other_documents(spark, no_documents):
    draw = random.Random(4)
    rows = []
    for i in range(600):
        words = [draw.choice(["The", "old", "river", "runs", "by", "a", "mill", "and", "stone."]) for _ in range(60)]
        rows.append((i, " ".join(words) if i % 4 else " ".join(w.upper() + "!!" for w in words)))
    table = spark.createDataFrame([*rows, (None, None), (9000, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(600)] + [(1, None), (None, 1)], "doc_id long, quality int")
    scored = [r for r in score_quality(table, labels).collect()]
    assert len(scored) == 602 and all(0 <= r.score <= 1 for r in scored)
    held = [r for r in scored if r.held_out and r.doc_id < 600]
    assert 100 < len(held) < 300 and np.mean([r.predicted == int(r.doc_id % 4 > 0) for r in held]) > 0.95
    assert {r.score for r in score_quality(table, labels.limit(0)).collect()} == {0.5}
    assert score_quality(no_documents, labels).count() == 0


def test_licences_are_stated_or_inherited(spark, no_documents):
    files = [
        ("LICENSE", "Apache License\nVersion 2.0, January 2004\nLicensed under the Apache License, Version 2.0"),
        ("a/COPYING", "The MIT License (MIT)"), ("a/b/c.py", "code"), ("a/b/d.py", "# Licensed under CC BY-NC 4.0.\ncode"),
        ("z.py", None), ("x/y.py", "a driving licence is needed to rent these cars in most towns"), (None, "MIT License"),
    ]
    found = {r.path: (r.licence, r.origin, r.directory) for r in find_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {
        "LICENSE": ("Apache-2.0", "own", None), "a/COPYING": ("MIT", "own", None), "a/b/c.py": ("MIT", "inherited", "a"),
        "a/b/d.py": ("CC-BY-NC-4.0", "own", None), "z.py": ("Apache-2.0", "inherited", ""), "x/y.py": ("Apache-2.0", "inherited", ""),
    }
    assert find_licences(no_documents.selectExpr("source path", "text")).count() == 0


def test_licence_scores_do_not_fall_as_tables_grow(spark):
    def score(n: int) -> float:
        files = [(f"{i}.py", f"This project is licensed under the MIT License, part {i}") for i in range(n)]
        files.append(("a.py", "This project is licensed under the MIT License"))
        return find_licences(spark.createDataFrame(files, "path string, text string"), at_least=0.1).where("path = 'a.py'").first().score

    assert score(4000) > score(40) - 0.02


def test_whole_licence_texts_are_recognised_and_unknown_ones_stop_inheritance(spark):
    texts = dict(full_texts()[::-1])
    mit = texts["MIT"].replace("MIT License", "").replace("<year> <copyright holders>", "2020 A. Nobody")
    files = [(f"all/{k}/LICENSE", v) for k, v in texts.items()]
    files += [
        ("LICENSE", mit), ("a.py", "code"), ("b/LICENSE", texts["BSD-3-Clause"]), ("b/c/d.py", "code"),
        ("e/LICENSE", "You may look at this program on Sundays, and must not copy it."), ("e/f/g.py", "code"), ("e/h.py", "# Licensed under CC BY 4.0\ncode"),
        ("i.c", "/*\n * " + mit.replace("\n", "\n * ") + "*/\nint main() {}"), ("j/LICENSE", " \n"), ("j/k.py", "code"),
        ("l.py", "\n".join(f"# {line}" for line in dict(full_texts())["LGPL-2.1"].splitlines()) + "\ncode"), ("m.py", "# comment\n" * 20_000),
    ]
    found = {r.path: (r.licence, r.origin, r.directory) for r in find_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert {k: found.pop(f"all/{k}/LICENSE")[0] for k in texts} == {k: k for k in texts}
    assert found == {
        "LICENSE": ("MIT", "own", None), "a.py": ("MIT", "inherited", ""), "b/LICENSE": ("BSD-3-Clause", "own", None),
        "b/c/d.py": ("BSD-3-Clause", "inherited", "b"), "e/LICENSE": (None, "unrecognised", "e"), "e/f/g.py": (None, "unrecognised", "e"),
        "e/h.py": ("CC-BY-4.0", "own", None), "i.c": ("MIT", "own", None), "j/LICENSE": ("MIT", "inherited", ""), "j/k.py": ("MIT", "inherited", ""),
        "l.py": ("LGPL-2.1", "own", None), "m.py": ("MIT", "inherited", ""),
    }


def test_secrets_of_several_words_are_one_span(spark):
    # Credentials made up for the test.
    draw = random.Random(6)
    plain = ["alpha", "stone", "river", "12.5", "2019-04-02", "Paper,", '"Paper', 'stone"']
    line = lambda: "".join(draw.choice("ABCDEFGHabcdefgh0123456789+/") for _ in range(64))
    block = lambda: "\n".join(["-----BEGIN RSA PRIVATE KEY-----", *(line() for _ in range(draw.randint(3, 9))), "-----END RSA PRIVATE KEY-----"])
    phrase = lambda: " ".join(draw.choice(["correct", "horse", "battery", "staple", "river"]) for _ in range(draw.randint(2, 6)))
    texts, wanted = [], []
    for i in range(300):
        words = [draw.choice(plain) for _ in range(90)]
        secret = block() if i % 3 == 0 else phrase()
        words[40:41] = ["\n" + secret + "\n"] if i % 3 == 0 else [f'\npassword = "{secret}"\n'] if i % 3 == 1 else ["river"]
        texts.append(" ".join(words))
        wanted.append(secret if i % 3 < 2 else None)
    tagger = SecretTagger.fit(texts[:240], [find_known(t) + find_long(t) for t in texts[:240]])
    for text, secret in zip(texts[240:], wanted[240:], strict=True):
        assert [text[a:b] for a, b in tagger.find(text)] == ([secret] if secret else [])
    text = 'password = "unmistakable horse battery"'
    spans = find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string"), tagger).first().spans
    assert spans == f"assign:0:24,tagged:12:{len(text) - 1}"


def test_secrets_are_learned_from_short_texts():
    # Credentials made up for the test.
    draw = random.Random(8)
    texts = [f'river stone token = "{draw.getrandbits(160):040x}"' if i % 2 else "river 12.5 stone Paper, alpha" for i in range(200)]
    tagger = SecretTagger.fit(texts, [find_known(t) for t in texts])
    text = 'stone credential = "k3j9x0q8z7w61v5u4t3s20r1q0p9o84n7m6l5k42"'
    assert [text[a:b] for a, b in tagger.find(text)] == ["k3j9x0q8z7w61v5u4t3s20r1q0p9o84n7m6l5k42"]


def test_filled_up_windows_count_like_shorter_ones():
    draw = np.random.default_rng(1)
    scores, moves = draw.normal(size=(1, 9, 3)), draw.normal(size=(3, 3))
    single, pairs = _marginals(scores, moves, np.arange(9)[None] < 5)
    short, short_pairs = _marginals(scores[:, :5], moves, np.ones((1, 5), dtype=bool))
    assert np.allclose(single[:, :5], short) and not single[:, 5:].any() and np.allclose(pairs, short_pairs)
