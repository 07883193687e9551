"""Line dedup, source divergence and conversation repair against brute force on small invented rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm import conversations, divergence, linededup

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WHITE = " \t\n\x0b\f\r"


def test_repeated_lines_equal_brute_force(spark):
    random = np.random.default_rng(3)
    pool = ["The very same line", " the VERY same line\t", "Short", "another long line", "É long line é é", "x" * 20_000, "", "  not white at ends  "]
    texts = ["\n".join(random.choice(pool + [f"a line of document {i}"] * 4, random.integers(1, 9))) for i in range(60)]
    texts += [None, "", "\n\n", "one more line\none more line"]
    rows = [(i, t, 1, "n") for i, t in enumerate(texts)] + [(5, texts[5], 2, "n"), (None, "the very same line\nseen without id only", 3, "n"),
                                                           (None, "Seen without id only", 4, "n"), (None, "Seen without id only", 4, "n")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_lines long, lines string")
    got = linededup.without_repeated_lines(documents, batches=5, fanout=2)
    assert got.columns == ["doc_id", "text", "lines", "n_lines", "n_dropped"]
    own: dict = {}
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            own.setdefault(line.translate(LOWER).strip(WHITE), i)
    want = []
    for i, text in [*enumerate(texts), (5, texts[5])]:
        lines = (text or "").split("\n")
        keep = [x for x in lines if len(x.translate(LOWER).strip(WHITE)) < 10 or own[x.translate(LOWER).strip(WHITE)] == i]
        want.append((i, "\n".join(keep) if text is not None else None, "n", len(lines), len(lines) - len(keep)))
    found = [tuple(r) for r in got.collect()]
    assert sorted((r for r in found if r[0] is not None), key=str) == sorted(want, key=str)
    without_id = [r[1:] for r in found if r[0] is None]
    # Equal texts without id are one document, so of the line that two texts hold one text keeps it.
    assert len(without_id) == 3 and sum(r[3] for r in without_id) in (2, 3)
    assert linededup.without_repeated_lines(documents.limit(0)).count() == 0


def test_line_runs_are_compacted_and_remember(spark):
    def batch(*lines):
        rows = spark.createDataFrame([(int(d), 0, t) for d, t in lines], "doc long, copy long, text string")
        return linededup.line_hashes(rows)

    runs = linededup.LineRuns(spark, fanout=2)
    try:
        for n in range(5):
            assert runs.add(batch((n, f"line number {n} here"))).count() == 0
        assert sum(map(len, runs.levels)) <= 3
        again = runs.add(batch((9, "line number 0 here\nfresh line text\nline number 4 here")))
        assert sorted(tuple(r) for r in again.collect()) == [(9, 0, 0), (9, 0, 2)]
    finally:
        runs.close()


def test_divergence_equals_brute_force(spark):
    random = np.random.default_rng(4)
    words = ["Wort", "WORT", "été", "a1b", "tea-cup", "x", "漢字", "Écoute", "zz\x00q"]
    rows = [(" ".join(random.choice(words, random.integers(0, 12))), str(random.choice(["en", "fr"])), str(random.choice(["web", "Book", "ü"])), 1)
            for _ in range(80)]
    rows += [(None, None, None, 1), ("", "en", "silent", 1), ("lone words", "de", "only", 1), ("a b", "it", "p", 1), (None, "it", "q", 1)]
    rows += rows[:3]
    documents = spark.createDataFrame(rows, "text string, lang string, source string, value long")
    counts, found_in = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, _ in rows:
        terms = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))
        counts[lang or "", source or ""].update(terms)
        found_in[lang or ""].update(terms.keys())
    want = set()
    for lang in {k[0] for k in counts}:
        kept, sources = [t for t, n in found_in[lang].items() if n >= 3], [s for x, s in counts if x == lang]

        def share(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own, whole = {s: share(counts[lang, s]) for s in sources}, share(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = sorted((-sum(abs(own[s][t] - own[o][t]) for t in kept), o) for o in sources if o != s)
            best = sorted((whole[t] - own[s][t], t) for t in kept if counts[lang, s][t] and own[s][t] > whole[t])[:50]
            want |= {(lang, s, part, item, -v, i + 1) for part, ranked in (("pair", pairs), ("term", best)) for i, (v, item) in enumerate(ranked)}
    assert {tuple(r) for r in divergence.divergences(documents, least=3).collect()} == want
    assert divergence.divergences(documents.limit(0)).count() == 0


def test_shares_are_exact_beyond_64_bits():
    counts, total, terms = np.array([10**14, 7]), np.array([3 * 10**14] * 2), 1000
    assert divergence.shares(counts, total, terms).tolist() == [1 + 10**9 * (n + 5) // (3 * 10**14 + 5 * terms) for n in counts.tolist()]


def _every_repair(roles, faults, most):
    """All letters of edits within a cost that end in a whole conversation, with their cost, by plain enumeration."""
    level = {("", "", 0): 0}
    for place in range(len(roles) + 1):
        for _ in range(3):
            for (letters, made, at), cost in list(level.items()):
                if at == place and cost + 2 <= most:
                    for role in "ua":
                        level.setdefault((letters + "I", made + role, at), cost + 2)
        if place < len(roles):
            late = faults[place] == "t"
            for (letters, made, at), cost in list(level.items()):
                if at == place:
                    level[letters + "D", made, at + 1] = cost + 3
                    if faults[place] not in "bd":
                        level[letters + "K", made + roles[place], at + 1] = cost + late
                        for role in "ua":
                            level[letters + "R", made + role, at + 1] = cost + 2 + late
            level = {k: c for k, c in level.items() if k[2] == place + 1 and c <= most}
    return [(c, k[0]) for k, c in level.items() if re.fullmatch("(s?(ua)+)?", k[1])]


def test_search_finds_the_cheapest_and_least_edits():
    for length in range(4):
        for roles in product("sua-", repeat=length):
            faults = "".join("-btd"[(i * 7 + len(set(roles)) + ord(r)) % 4] if i % 2 else "-t"[ord(r) % 2] for i, r in enumerate(roles))
            assert conversations.cheapest_edits("".join(roles), faults) == min(_every_repair(roles, faults, 3 * length)), (roles, faults)


def test_parts_of_a_conversation_give_what_the_whole_gives(spark):
    random = np.random.default_rng(6)
    # Invented chat turns, damaged on purpose.
    turns = [(c, None if random.random() < 0.05 else int(t), str(random.choice(["system", "user", "assistant", "tool"], p=[0.1, 0.5, 0.3, 0.1])),
              str(random.choice(["Fine.", "cut off", " ", "", f"Turn {t}?"])), 0) for c in range(12) for t in range(random.integers(1, 30))]
    turns += [(None, 1, None, None, 0), (None, 3, "user", "Hello.", 0), (50, None, "user", "a" * 100_000, 0)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, part long")
    whole = {r["conv_id"]: r for r in conversations.audited(rows).collect()}
    assert whole == {r["conv_id"]: r for r in conversations.audited(rows, part_turns=4).collect()}
    assert len(whole) == 14 and whole[None]["gaps"] == 1 and whole[None]["blank"] == 1 and whole[None]["audit"] == "DKI"
    edits, _ = conversations.repaired(rows)
    kept = edits.where("edit != 'D'").orderBy("conv_id", "part", "step").groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "step", "role"))).alias("r"))
    for r in kept.collect():
        assert re.fullmatch("(s?(ua)+)?", "".join(x["role"][0] for x in r["r"]))
    assert conversations.audited(rows.limit(0)).count() == 0
