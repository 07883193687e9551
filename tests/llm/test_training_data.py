"""The training-data operators on small invented rows, against brute force, round trips or held-out accuracy."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import decontaminate, licenses, mixing, neardup, neighbours, pii, secrets, sharding, toxicity, warc
from tillroll.session import fresh_folder

DOC = "doc_id long, text string, source string, size long, _node long"
WORDS = [a + b + c for a in "bdfgklmprt" for b in "aeio" for c in ("n", "st", "lk", "rm", "x", "sh", "nd", "p", "ck", "v")]


def _docs(spark, texts, start=0):
    """Documents with columns whose names clash with those that operators add."""
    return spark.createDataFrame([(start + i, t, f"s{i % 3}" if i % 7 else None, 5, 6) for i, t in enumerate(texts)], DOC)


def _text(seed, n=60):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def _edited(text, seed, n=3):
    words = text.split()
    for i in np.random.default_rng(seed).choice(len(words), n, replace=False):
        words[i] = f"x{seed}"
    return " ".join(words)


ODD = [None, "", " \n\t", "one", "one", "two words", "a" * 50_000, "é ü 漢字 \u0085  x"]


def test_near_duplicates_equal_brute_force(spark):
    base = _text(1)
    texts = [*ODD, *[_edited(base, i, 2) for i in range(60)], base, base.upper(), *[_text(i) for i in range(100, 120)]]
    got = {r["doc_id"]: r for r in neardup.near_duplicates(_docs(spark, texts)).collect()}
    sets = [set(neardup.shingles(t).tolist()) for t in texts]
    root = list(range(len(texts)))

    def find(x):
        return x if root[x] == x else find(root[x])

    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    assert {i: r["component_id"] for i, r in got.items()} == {i: find(i) for i in range(len(texts))}
    assert all(got[i]["n_shingles"] == len(sets[i]) for i in got)


def test_one_of_each_group_and_of_repeated_rows_stays(spark):
    docs = _docs(spark, [_text(1), _text(1), _text(2), None])
    kept = neardup.one_of_each(docs.union(docs.where("doc_id = 2")).union(spark.createDataFrame([(None, _text(1), None, 1, 1)], DOC)))
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["0", "2", "3", "None"]
    assert kept.columns == docs.columns and neardup.one_of_each(docs.limit(0)).count() == 0


def test_block_links_are_exact():
    import pandas as pd
    random = np.random.default_rng(3)
    base = random.integers(0, 10**9, 50)
    sets = [np.unique(np.r_[base[:random.integers(35, 50)], random.integers(0, 10**9, random.integers(0, 8))]) for _ in range(40)]
    frame = pd.DataFrame({"_node": range(40), "_root": [i // 2 for i in range(40)], "_shingles": sets})
    want = {(i, j) for i in range(40) for j in range(i) if i // 2 != j // 2
            and 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))}
    assert want and set(neardup.block_links(frame).itertuples(index=False, name=None)) == want


def test_reparameterised_questions_are_leaks(spark):
    question = "If a train with {} wagons travels {} km in {} hours while {} waits, how far does the train go in {} hours?"
    items = spark.createDataFrame([(1, question.format(12, 60, 2, "Anna", 6)), (2, None), (3, "short"), (4, _text(9, 30))], "item_id long, text string")
    docs = _docs(spark, [question.format(9, 80, 3, "Bert", 7), "before " + _text(9, 30) + " after", _text(5), *ODD])
    got = decontaminate.leaks(docs, items)
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == {(0, 1), (1, 4)}
    assert decontaminate.without_leaks(docs, items).count() == docs.count() - 2
    assert decontaminate.without_leaks(docs, items.limit(0)).count() == docs.count()


def test_slots_must_be_filled_consistently(spark):
    text = "take {} apples and then put {} apples next to the other {} apples before you eat {} apples with friends"
    items = spark.createDataFrame([(1, text.format(5, 5, 5, 5))], "item_id long, text string")
    got = decontaminate.leaks(_docs(spark, [text.format(7, 7, 7, 7), text.format(1, 2, 3, 4)]), items)
    assert [r["doc_id"] for r in got.collect()] == [0]


def test_common_phrases_are_no_leaks(spark):
    long = _text(21, 60).split()
    items = spark.createDataFrame([(1, "What is the capital of France?"), (2, " ".join(long))], "item_id long, text string")
    scattered = " ".join(" ".join(long[i:i + 5]) + " " + _text(i, 80) for i in range(0, 60, 5))
    docs = _docs(spark, ["It is the capital of Germany", "They say Berlin is the capital of Germany.", scattered,
                         "He asks: What is the capital of France? Nobody knows", "he asks What is the capital of France? Nobody knows",
                         " ".join([*long[:20], "well", *long[20:]])])
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.leaks(docs, items).collect()} == {(3, 1), (4, 1), (5, 2)}


def test_items_without_usable_windows_are_found(spark):
    items = spark.createDataFrame([(1, "What is 345 + 678 ?"), (2, "Name three rivers"), (3, "法国的首都是哪里"), (4, "Chapter 7"), (5, "1 2 3 4 5 6")],
                                  "item_id long, text string")
    docs = _docs(spark, ["so What is 345 + 678 ? Well", "What is 12 + 30 ?", "What is 12 - 30 ?", "please name three rivers.", "请问法国的首都是哪里？谢谢",
                         "see chapter 7, page 2", "see chapter 8", "1 2 3 4 5 6", "9 8 7 6 5 4 3", *ODD])
    got = {(r["doc_id"], r["item_id"]) for r in decontaminate.leaks(docs, items).collect()}
    assert got == {(0, 1), (1, 1), (3, 2), (4, 3), (5, 4), (7, 5)}


def test_toxicity_on_held_out_texts():
    # Invented insults stand for toxic words.
    insults = ["gromplish", "vexnark", "blurtwod", "skizzard"]
    random = np.random.default_rng(1)
    labels = [i % 4 == 0 for i in range(1200)]
    texts = [" ".join(random.permutation([*random.choice(WORDS, 60), *random.choice(insults, 2 * y)])) for y in labels]
    model = toxicity.fit(texts[:800], labels[:800])
    found = model.score(model.scorer()(texts[800:])) >= toxicity.THRESHOLD
    assert (found == np.array(labels[800:])).mean() > 0.95


def test_toxicity_is_learnt_from_very_long_texts(spark):
    # The insult is invented.
    ordinary = [_text(i, 60) + " w" * 60_000 for i in range(60)]
    docs = _docs(spark, [t + " gromplish" * (i % 2) for i, t in enumerate(ordinary)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, toxic int")
    model = toxicity.fit_on(docs, labels)
    scores = model.score(model.scorer()([_text(99), _text(98) + " gromplish"]))
    assert scores[0] < 0.5 < scores[1]


def test_fitting_toxicity_leaves_little_memory_behind(spark, monkeypatch):
    docs = _docs(spark, [_text(i) for i in range(9)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(9)], "doc_id long, toxic int")
    last, fit = [], toxicity.fit

    def fit_with_garbage(*sample):
        garbage = [bytes(2000) for _ in range(100_000)]
        last.append(bytes(2000))  # Lies behind the garbage, so the C library doesn't release that by itself.
        del garbage
        return fit(*sample)

    def resident():
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6

    before = resident()
    monkeypatch.setattr(toxicity, "fit", fit_with_garbage)
    toxicity.fit_on(docs, labels)
    assert resident() - before < 60


def test_toxicity_of_odd_rows_and_without_labels(spark):
    docs = _docs(spark, ODD)
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    got = toxicity.score(docs, toxicity.fit_on(docs, labels)).collect()
    assert len(got) == len(ODD) and all(0 <= r["score"] <= 1 and r["predicted"] == 0 for r in got)


def test_mix_meets_targets(spark):
    docs = _docs(spark, [_text(i, 5 + i % 40) for i in range(600)] + ODD).withColumn("size", mixing.words(F.col("text")))
    rows = mixing.mix(docs, shards=8).collect()
    assert [mixing.targets([10, 10, 10], [5, 2, 1])[i] for i in (0, 1)] == [20, pytest.approx(16.67, abs=0.01)]
    assert len(rows) == docs.count()
    for source in ("s0", "s1", "s2", None):
        own = [r for r in rows if r["source"] == source]
        assert sum(r["size"] * len(r["mix_shards"]) for r in own) == pytest.approx(own[0]["target"], rel=0.01)
    assert max(len(r["mix_shards"]) for r in rows) <= 2
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs.repartition(5), shards=8).collect()))
    assert mixing.mixed(docs.limit(0)).count() == 0 and mixing.mixed(docs).columns == docs.columns


def test_quotas_are_exact():
    quotas = mixing.split_quotas([1000, 37, 0, 1], 7)
    assert quotas.sum(0).tolist() == [1000, 37, 0, 1] and quotas.min() >= 0
    assert np.ptp(quotas.sum(1)) <= 3


def test_shards_are_even_and_stable(spark):
    names = [f"n{i}" for i in range(10)]
    full, less = sharding.lookup_table(names, 10_007), sharding.lookup_table(names[:-1], 10_007)
    assert np.ptp(np.bincount(full)) <= 1
    assert np.mean([a != b for a, b in zip(full, less) if a != 9]) < 0.1
    docs = _docs(spark, [None] * 40).withColumn("doc_id", F.lit(None).cast("long")).withColumn("shard", F.rand(1))
    placed = sharding.placed(docs)
    assert placed.count() == 40 and placed.select("shard").distinct().count() > 1
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 10_000)


def test_whole_documents_are_placed_and_those_without_id_spread(spark):
    folder = fresh_folder(spark, "test-shards")
    docs = _docs(spark, [_text(i, 5) for i in range(300)]).withColumn("doc_id", F.lit(None).cast("long"))
    docs.write.parquet(f"{folder}/documents.parquet")
    got = sharding.document_shards(spark, folder)
    assert got.columns == [*docs.columns, "slot", "shard"] and got.count() == 300
    assert got.select("shard").distinct().count() > 50


def test_archives_come_back_whole(spark):
    # Invented pages: one quotes a whole record, two repeat a payload, and others are odd.
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = [(1, "http://a/\r\nX: y", f"<p>{inner}{inner}</p>"), (5, None, "x" * 200), (3, "u", "x" * 200), (4, "u", None), (6, "u", ""),
             (7, "u", "short"), (8, "u", "short"), (9, "é", "ü\r\n\r\n漢" * 3000)]
    path = fresh_folder(spark, "test-warc")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = {r["page_id"]: tuple(r)[1:] for r in warc.read_archives(spark, path).collect()}
    want = {i: (len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(), "revisit" if i == 5 else "response", 3 if i == 5 else None)
            for i, _, h in pages}
    assert got == want


def test_archives_keep_long_headers_and_whole_ids(spark):
    big = 2**62 + 1
    pages = [(big, "data:," + "x" * 5_000_000, "y" * 200), (big + 2, "u", "y" * 200), (None, "u", "z"), (7, "u", "w")]
    path = fresh_folder(spark, "test-warc")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), path)
    got = {(r["page_id"], r["refers_to"]) for r in warc.read_archives(spark, path).collect()}
    assert got == {(big, None), (big + 2, big), (None, None), (7, None)}


def test_broken_archives_raise_an_error(spark):
    # A made-up archive whose second record is cut off.
    record = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    path = fresh_folder(spark, "test-warc")
    spark.createDataFrame([(record + record[:-9],)], "record string").coalesce(1).write.option("lineSep", "\n").text(path)
    with pytest.raises(Exception, match="no whole record begins at"):
        warc.read_archives(spark, path).collect()


def test_chain_skips_magic_in_payloads():
    starts, nexts = np.array([0, 10, 15, 30, 40]), np.array([30, 15, 40, 50, 50])
    assert warc.reachable(starts, nexts).tolist() == [True, False, False, True, False]
    assert warc.reachable(np.array([5]), np.array([9])).tolist() == [False]


def test_neighbours_have_high_recall(spark):
    random = np.random.default_rng(2)
    centres = random.normal(size=(12, 24))
    vectors = centres[random.integers(0, 12, 3000)] + random.normal(size=(3000, 24)) * 0.6
    vectors[100:160] = vectors[100]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9001, None), (9002, [0.0] * 24), (9003, [1.0, None]), (9004, [float("nan")] * 24), (None, [1.0] * 24)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found: dict = {}
    for r in neighbours.nearest(table, every=100, k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    scores = vectors @ vectors.T
    hits = [len(set(np.lexsort((np.arange(3000), -np.where(np.arange(3000) == q, -np.inf, scores[q])))[:10]) & set(own)) for q, own in found.items()]
    assert len(found) == 30 and np.mean(hits) >= 9
    assert neighbours.nearest(table.where("vec_id > 9000"), every=1).count() == 0


def test_licenses_are_found_where_phrases_and_templates_stand(spark):
    mit = dict(licenses.TEMPLATES)["mit"].split()
    texts = ["Apache License, then the GNU General  Public\nLicense; apache-license", " ".join(mit[:-3]), " ".join(mit[:8]), *ODD]
    got = {r["doc_id"]: r for r in licenses.scan(_docs(spark, texts)).collect()}
    assert (got[0]["n_base"], got[0]["first_word"], got[0]["last_word"], got[0]["labels"]) == (3, 0, 8, "apache,gpl")
    assert got[1]["base_labels"] == "" and got[1]["labels"] == "mit" and got[1]["score"] >= 0.8
    assert got[2]["labels"] == "" and got[3]["n_words"] == 0 and got[3]["first_word"] is None


def test_personal_data_patterns_and_field(spark):
    # Invented addresses and numbers; the card number is the usual test number.
    text = "write a.b@mail.example.com or +1 (017) 555-7713, pay 4111 1111 1111 1111 from 10.0.0.255 not 10.0.0.256"
    kinds = [(k, text[s:e]) for s, e, k in pii.pattern_spans(text)]
    assert kinds == [("email", "a.b@mail.example.com"), ("phone", "+1 (017) 555-7713"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.255")]
    docs = _docs(spark, [text, "see a@b", *ODD])
    got = {r["doc_id"]: r for r in pii.search(docs, pii.pattern_labels(docs)).collect()}
    assert got[0]["n_card"] == 1 and got[0]["spans"].startswith("email:6:26") and got[2]["spans"] == ""
    assert got[1]["base_sha256"] == hashlib.sha256(b"").hexdigest() and len(got) == 2 + len(ODD)


def test_viterbi_equals_all_paths():
    from itertools import product
    random = np.random.default_rng(4)
    scores, move = random.normal(size=(3, 4, 5)), random.normal(size=(5, 5))
    for own, path in zip(scores, pii.viterbi(scores, move)):
        best = max(product(range(5), repeat=4), key=lambda p: sum(own[i, x] for i, x in enumerate(p)) + sum(move[a, b] for a, b in zip(p, p[1:])))
        assert tuple(path) == best


def test_forest_removes_false_positives(spark):
    # Invented keys and other long values.
    value = [hashlib.sha256(str(i).encode()).hexdigest()[:40] for i in range(300)]
    findings = spark.createDataFrame([(v, 'token = "' if i % 2 else "commit ", '"' if i % 2 else " ", "src", i % 2) for i, v in enumerate(value[:250])],
                                     "candidate string, before string, after string, path string, is_secret int")
    docs = _docs(spark, [*[f'set token = "{v}" now' if i % 2 else f"see commit {v} now" for i, v in enumerate(value[250:])], *ODD])
    got = secrets.scan(docs, findings).where("doc_id < 50").collect()
    assert len(got) == 50 and np.mean([r["is_secret"] == bool(r["doc_id"] % 2) for r in got]) > 0.95
    assert all(r["is_secret"] for r in secrets.scan(docs, findings.limit(0)).collect())


def test_assigned_values_are_candidates_with_their_names(spark):
    # All keys and passwords are made up.
    key, padded = "Zk3vQ9" * 5, "QmFzZTY0" * 3 + "=="
    texts = [f"run API_KEY={key} now", 'password: "hunter2secret"', f'"service_secret_access_key": "{key}"', f"SERVICE_SECRET_ACCESS_KEY='{key}'", f"see {padded}, there",
             "the password is short: abcdefgh", "pwd=short", f"a={'x' * 300_000}=b", "password=" + "y=" * 100_000]
    rows = secrets.candidates(_docs(spark, [*texts, *ODD])).orderBy("doc_id", "nth").collect()
    found = [[(r["candidate"], r["before"][-12:]) for r in rows if r["doc_id"] == i] for i in range(len(texts))]
    assert found[0] == [(key, "run API_KEY=")] and found[1] == [("hunter2secret", 'password: "')]
    assert found[2][-1] == (key, 'ess_key": "'.rjust(12, "c")) and found[3] == [(key, "CCESS_KEY='".rjust(12, "A"))]
    assert [c for c, _ in found[4]] == [padded] and found[5] == found[6] == found[7] == [] and len(found[8]) == 1


def test_dictionary_words_cover_joined_names(spark):
    docs = _docs(spark, ["the user name of every table", "a user has one name and a table", *ODD])
    found = spark.createDataFrame([("userNameTable",), ("user_name",), ("user_name",), ("x9Kq_Zr7",)], "candidate string")
    got = {r["candidate"]: r["_covered"] for r in secrets.covered(found, secrets.dictionary(docs)).collect()}
    assert got == {"userNameTable": 1.0, "user_name": pytest.approx(8 / 9), "x9Kq_Zr7": 0.0}


def test_strict_personal_data_equals_plain_patterns():
    kinds = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, text):
        digits = [int(c) for c in text if c in "0123456789"]
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])]
        return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in text.split(".")), "phone": 9 <= len(digits) <= 15,
                "card": 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0}[kind]

    random = np.random.default_rng(8)
    for alphabet in ("a1.@-+ ", "0123456789 -", "12.. ", "+12(). -"):
        for _ in range(1500):
            text = "".join(random.choice(list(alphabet), 40))
            plain = {(m.start(), m.end(), kind) for kind, p in kinds.items() for m in re.finditer(p, text) if valid(kind, m[0])}
            assert set(pii.pattern_spans(text)) == plain, text


def test_labels_come_from_whole_texts(spark):
    # The address is made up.
    far = "word " * 20_000 + "write to nobody@example.org today"
    assert pii.labelled_chains(far) == [("nobody@example.org", "email:0:18")]
    rows = {tuple(r) for r in pii.pattern_labels(_docs(spark, [far, far, "1 " * 50, *ODD])).collect()}
    assert ("nobody@example.org", "email:0:18") in rows and {len(t.split()) for t, _ in rows} == {1, 32, 18}


def test_license_matches_equal_a_search_of_every_block():
    random = np.random.default_rng(9)
    frequency = {w.encode(): int(n) for w, n in zip(WORDS, random.integers(0, 50, len(WORDS)))}
    texts = [" ".join(random.choice(WORDS[:30], n)) for n in (3, 6, 12, 12)]
    templates = [licenses.Template(f"t{i}", t, frequency) for i, t in enumerate(texts)]
    index, matches = licenses.prefix_index(templates), 0
    for _ in range(400):
        quote = [w for w in texts[random.integers(4)].split() if random.random() < 0.9]
        words = [w.encode() for w in [*random.choice(WORDS[:60], random.integers(0, 20)), *quote, *random.choice(WORDS[:60], 9)]]
        plain = {}
        for t in templates:
            best = max(len(set(words[i:i + t.block]) & set(t.words)) for i in range(len(words))) / len(t.words)
            if best >= licenses.CONTAINMENT:
                plain[t.label] = best
        assert licenses.quoted(words, set(words), index) == plain
        matches += len(plain)
    assert matches > 100
