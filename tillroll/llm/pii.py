"""Personal data by patterns and a linear-chain conditional random field.

Patterns find addresses, cards and numbers of a strict form. A conditional
random field over word shapes finds more of them where the form differs. It is
trained from a small labelled table and decoded by Viterbi over batches of
equally long word chains.

Words without digit or ``@`` carry no personal data of these kinds and are
labelled so by the model's definition. A chain is a run of other words, with
its neighbours' shapes as features, so that whole texts are decoded exactly.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import hash_bound, read_table

KINDS = ("email", "ip", "card", "phone")
LABELLED_TEXTS = 2000
"""Texts that ``pattern_labels`` looks at, twice as many at most by chance."""
LABELLED_CHAINS = 20_000
"""Runs of words that a labelled table made by ``pattern_labels`` holds, at most."""
CHAIN_WORDS = 32
"""Words of a run that are learnt from together; longer runs are split. Whole runs are decoded."""

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
# Without the look-behind, every digit of a long number would be tried as a start.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARKED = re.compile(r"[0-9@]\S*")
_SEPARATORS = str.maketrans("", "", " -().+")

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in text.split("."))


def _is_card(text: str) -> bool:
    digits = text.translate(_SEPARATORS)
    return 12 <= len(digits) <= 19 and luhn(digits)


def _is_phone(text: str) -> bool:
    return 9 <= len(text.translate(_SEPARATORS)) <= 15


def _emails(text: str) -> Iterator[Span]:
    """Matches of local part and domain; searched from each ``@``, so that long words take linear time."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            end = found.end()
            yield start, end, "email"
        else:
            end = at + 1
        at = text.find("@", end)


def pattern_spans(text: str) -> list[Span]:
    """Spans of strict form, ordered by start and then as in KINDS."""
    spans = list(_emails(text))
    for pattern, valid, kind in ((_IP, _is_ip, "ip"), (_CARD, _is_card, "card"), (_PHONE, _is_phone, "phone")):
        spans += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if valid(m[0])]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _chains(text: str) -> list[list[tuple[int, int]]]:
    """Runs of words that hold a digit or ``@``, as their places."""
    runs: list[list[tuple[int, int]]] = []
    end = 0
    for m in _MARKED.finditer(text):
        start = m.start()
        while start > end and not text[start - 1].isspace():
            start -= 1
        if runs and start - end <= 1 and end:
            runs[-1].append((start, m.end()))
        else:
            runs.append([(start, m.end())])
        end = m.end()
    return runs


def shape(word: str) -> str:
    """Letters, digits and the lengths of digit runs: ``(017)`` is ``(3)``, ``Ab-12`` is ``a-2``."""
    out = re.sub(r"[0-9]+", lambda m: str(min(len(m[0]), 9)), re.sub(r"[^\W0-9]+", "a", word))
    return out.rstrip(".,;:!?")


def _features(text: str, chain: list[tuple[int, int]]) -> list[list[str]]:
    shapes = [shape(text[a:b]) for a, b in chain]
    around = ["^", *shapes, "$"]
    return [[f"s={s}", f"p={around[i]}", f"n={around[i + 2]}", f"k={re.sub('[1-9]', '0', s)}",
             f"d={min(20, sum(c.isdigit() for c in text[a:b]))}"]
            for i, (s, (a, b)) in enumerate(zip(shapes, chain))]


@dataclass(frozen=True)
class Model:
    """Weights of each feature for each label (0 is none) and of each pair of neighbouring labels."""

    features: dict[str, int]
    emit: np.ndarray
    move: np.ndarray

    def emissions(self, chains: list[list[list[str]]]) -> np.ndarray:
        """Scores of equally long chains: chain, word, label."""
        unknown = len(self.emit) - 1
        ids = np.array([[[self.features.get(f, unknown) for f in word] for word in chain] for chain in chains])
        return self.emit[ids].sum(2)

    def decode(self, chains: list[list[list[str]]]) -> list[np.ndarray]:
        """The best labels of each chain, by Viterbi over batches of equal length."""
        by_length, out = defaultdict(list), [np.zeros(0, int)] * len(chains)
        for i, chain in enumerate(chains):
            by_length[len(chain)].append(i)
        for length, members in by_length.items():
            size = max(1, 200_000 // length)
            for k in range(0, len(members), size):
                part = members[k:k + size]
                for i, labels in zip(part, viterbi(self.emissions([chains[j] for j in part]), self.move)):
                    out[i] = labels
        return out


def viterbi(scores: np.ndarray, move: np.ndarray) -> np.ndarray:
    """The best label sequence of each chain."""
    best, back = scores[:, 0], []
    for t in range(1, scores.shape[1]):
        total = best[:, :, None] + move
        back.append(total.argmax(1))
        best = total.max(1) + scores[:, t]
    path = [best.argmax(1)]
    for step in reversed(back):
        path.append(np.take_along_axis(step, path[-1][:, None], 1)[:, 0])
    return np.stack(path[::-1], 1)


def _sum_exp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def train(chains: list[list[list[str]]], labels: list[list[int]], rounds: int = 120, ridge: float = 1e-3) -> Model:
    """Maximise the conditional likelihood by Adam steps over all chains; without chains nothing is ever found."""
    names = sorted({f for chain in chains for word in chain for f in word})
    features = {f: i for i, f in enumerate(names)}
    emit, move = np.zeros((len(names) + 1, len(KINDS) + 1)), np.zeros((len(KINDS) + 1,) * 2)
    emit[-1, 0] = 0.2  # an unknown shape speaks against personal data
    groups = defaultdict(lambda: ([], []))
    for chain, own in zip(chains, labels):
        groups[len(chain)][0].append([[features[f] for f in word] for word in chain])
        groups[len(chain)][1].append(own)
    batches = [(np.array(x), np.array(y)) for x, y in groups.values()]
    moments = [np.zeros_like(emit), np.zeros_like(emit), np.zeros_like(move), np.zeros_like(move)]
    total = max(1, len(chains))
    for step in range(1, rounds + 1):
        g_emit, g_move = -ridge * emit, -ridge * move
        for ids, y in batches:
            scores = emit[ids].sum(2)
            ahead, behind = [scores[:, 0]], [np.zeros_like(scores[:, 0])]
            for t in range(1, scores.shape[1]):
                ahead.append(_sum_exp(ahead[-1][:, :, None] + move, 1) + scores[:, t])
                behind.append(_sum_exp(move + (scores[:, -t] + behind[-1])[:, None], 2))
            behind, norm = behind[::-1], _sum_exp(ahead[-1], 1)
            for t in range(scores.shape[1]):
                gap = np.eye(len(KINDS) + 1)[y[:, t]] - np.exp(ahead[t] + behind[t] - norm[:, None])
                np.add.at(g_emit, ids[:, t], gap[:, None] / total)
                if t:
                    pair = np.exp(ahead[t - 1][:, :, None] + move + (scores[:, t] + behind[t])[:, None] - norm[:, None, None])
                    np.add.at(g_move, (y[:, t - 1], y[:, t]), 1 / total)
                    g_move -= pair.sum(0) / total
        for value, g, m, v in ((emit, g_emit, *moments[:2]), (move, g_move, *moments[2:])):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            value += 0.2 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return Model(features, emit, move)


def _labels(chain: list[tuple[int, int]], spans: list[Span]) -> list[int]:
    """For each word the kind of the span that covers most of it, else 0."""
    return [next((KINDS.index(k) + 1 for s, e, k in spans if min(e, b) - max(s, a) > (b - a) / 2), 0) for a, b in chain]


def fit(labelled: list[tuple[str, list[Span]]]) -> Model:
    chains, labels = [], []
    for text, spans in labelled:
        for chain in _chains(text):
            for i in range(0, len(chain), CHAIN_WORDS):
                chains.append(_features(text, chain[i:i + CHAIN_WORDS]))
                labels.append(_labels(chain[i:i + CHAIN_WORDS], spans))
    return train(chains, labels)


def found_spans(text: str, chains: list[list[tuple[int, int]]], labels: list[np.ndarray], strict: list[Span]) -> list[Span]:
    """What the labels add to the strict spans: runs of one kind that hold a possible value and overlap no strict span."""
    valid = {"email": lambda t: bool(re.fullmatch(r"\S+@\S+\.\S+", t)), "ip": lambda t: t.count(".") == 3 and _is_ip(t) if re.fullmatch(r"[0-9.]+", t) else False,
             "card": _is_card_text, "phone": lambda t: bool(re.fullmatch(r"[0-9().+\s/-]+", t)) and _is_phone(re.sub(r"[\s/]", "", t))}
    out = []
    for chain, own in zip(chains, labels):
        i = 0
        while i < len(chain):
            j = i
            while j + 1 < len(chain) and own[j + 1] == own[i]:
                j += 1
            if own[i]:
                start, end = chain[i][0], chain[j][1]
                core = text[start:end].strip(".,;:!?\"'<>[]{}*#$%&")
                start += text[start:end].find(core) if core else 0
                kind = KINDS[own[i] - 1]
                if core and valid[kind](core) and all(start + len(core) <= s or e <= start for s, e, _ in strict):
                    out.append((start, start + len(core), kind))
            i = j + 1
    return out


def _is_card_text(text: str) -> bool:
    return bool(re.fullmatch(r"[0-9][0-9\s.-]*[0-9]", text)) and _is_card(re.sub(r"\s", "", text))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1])))


def labelled_chains(text: str) -> list[tuple[str, str]]:
    """The runs of words with digits or ``@`` of a whole text, each with the strict spans in it."""
    parts = [chain[i:i + CHAIN_WORDS] for chain in _chains(text) for i in range(0, len(chain), CHAIN_WORDS)]
    ends, own = [part[-1][1] for part in parts], [[] for _ in parts]
    for start, end, kind in pattern_spans(text):
        i = bisect_right(ends, start)
        while i < len(parts) and parts[i][0][0] < end:
            first = parts[i][0][0]
            own[i].append((max(start, first) - first, min(end, ends[i]) - first, kind))
            i += 1
    return [(text[part[0][0]:end], _joined(spans)) for part, end, spans in zip(parts, ends, own)]


def pattern_labels(documents: DataFrame) -> DataFrame:
    """A small labelled table where none exists: runs of words from whole texts with their strict spans, drawn by a hash."""
    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text in batch["text"]:
                yield pd.DataFrame(labelled_chains(text), columns=["text", "spans"], dtype=str)

    texts = documents.select("text").where(F.col("text").rlike("[0-9@]"))
    drawn = texts.where(F.xxhash64("text") <= F.lit(hash_bound(texts.count(), LABELLED_TEXTS))).distinct()
    return drawn.mapInPandas(label, "text string, spans string").distinct().orderBy(F.xxhash64("text"), "text", "spans").limit(LABELLED_CHAINS)


def search(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """The personal data in each row's whole text; a null text is empty.

    Counts and ``base_sha256`` are of the strict spans alone; ``spans`` has
    those of the random field too, each as ``kind:start:end`` in characters.
    ``labelled`` has texts and their spans in the same form.
    """
    rows = sorted((r["text"], r["spans"] or "") for r in labelled.collect() if r["text"])
    model = fit([(text, [(int(s), int(e), k) for k, s, e in (x.split(":") for x in spans.split(",") if x)]) for text, spans in rows])
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.iloc[i:i + 500]
                texts = [t or "" for t in part["text"]]
                strict, chains = [pattern_spans(t) for t in texts], [_chains(t) for t in texts]
                decoded = iter(sent.value.decode([_features(t, c) for t, own in zip(texts, chains) for c in own]))
                out = []
                for text, spans, own in zip(texts, strict, chains):
                    more = found_spans(text, own, [next(decoded) for _ in own], spans)
                    kinds = [k for _, _, k in spans]
                    out.append((*(kinds.count(k) for k in KINDS), hashlib.sha256(_joined(spans).encode()).hexdigest(), _joined(spans + more)))
                yield pd.DataFrame(out, columns=[*(f"n_{k}" for k in KINDS), "base_sha256", "spans"]).assign(doc_id=part["doc_id"].values)

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"{', '.join(f'n_{k} long' for k in KINDS)}, base_sha256 string, spans string, doc_id {kind}"
    return documents.select("doc_id", "text").mapInPandas(run, schema).select("doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data in every document of the corpus."""
    documents = read_table(spark, folder, "documents")
    return search(documents, pattern_labels(documents))
