"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic passages and one on
ordinary text. Each word of a document is a window that is compressed with
both; toxic words come out shorter with the toxic dictionary. A logistic
calibration turns a document's largest savings into a score from 0 to 1.

Windows of a few letters are too short for a compressor to tell apart, so
every letter is written together with the letters that follow it. A known
word is then one long match, an unknown one is many bytes of literals, and a
known stem with another ending lies between.
"""

from __future__ import annotations

import ctypes
import math
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import folded_words, read_table

FIT_DOCS = 5000
"""Labelled documents of each class that a model is fitted on, at most."""

THRESHOLD = 0.7
STRETCH = 4
LEVEL = 3
CACHED_WORDS = 400_000
DICTIONARY = 65_536
"""Bytes of each trained dictionary, at most."""


def _stretched(text: bytes) -> bytes:
    """Each byte followed by the next ones: STRETCH bytes for one."""
    padded = np.frombuffer(text + b" " * STRETCH, np.uint8)
    return np.stack([padded[i:i + len(text)] for i in range(STRETCH)], 1).tobytes()


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        LEVEL, write_content_size=0, write_dict_id=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
    return zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary), compression_params=params)


def _lengths(buffer: bytes, segments: np.ndarray, compressor: zstandard.ZstdCompressor) -> np.ndarray:
    out = compressor.multi_compress_to_buffer(
        zstandard.BufferWithSegments(buffer, segments.astype("<u8").tobytes()), threads=1)
    return np.fromiter((len(out[i]) for i in range(len(out))), np.int32, len(out))


@dataclass(frozen=True)
class Model:
    """Both dictionaries and the calibration of the document score."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...] = ()

    def savings(self, distinct: list[bytes], compressors=None) -> np.ndarray:
        """Bytes that the toxic dictionary saves over the ordinary one, for each word."""
        if not distinct:
            return np.zeros(0, np.int32)
        toxic, ordinary = compressors or (_compressor(self.toxic), _compressor(self.ordinary))
        sizes = np.fromiter(map(len, distinct), np.int64, len(distinct))
        starts = np.cumsum(sizes + STRETCH) - sizes - STRETCH
        segments = np.stack([starts, sizes + 1], 1) * STRETCH
        # So many spaces lie between words that no window holds letters of the next one.
        buffer = _stretched((b" " * STRETCH).join(distinct) + b" " * STRETCH)
        return _lengths(buffer, segments, ordinary) - _lengths(buffer, segments, toxic)

    def scorer(self):
        """A function from texts to their features; savings of words seen before are kept, up to a bound."""
        compressors, known = (_compressor(self.toxic), _compressor(self.ordinary)), {}

        def features(texts) -> np.ndarray:
            rows = []
            for part in _parts(texts):
                sets = [set(folded_words(t)) for t in part]
                fresh = list(set().union(*sets).difference(known))
                known.update(zip(fresh, self.savings(fresh, compressors).tolist()))
                rows += [_features([known[w] for w in s]) for s in sets]
                if len(known) > CACHED_WORDS:
                    known.clear()
            return np.array(rows, float).reshape(len(rows), N_FEATURES)

        return features

    def score(self, features: np.ndarray) -> np.ndarray:
        w = np.array(self.weights)
        return 1 / (1 + np.exp(-np.clip(features @ w[:-1] + w[-1], -30, 30)))


N_FEATURES = 6


def _features(savings: list[int]) -> tuple[float, ...]:
    """The three largest savings, how many words save much, and the document's size."""
    top = (sorted(savings, reverse=True)[:3] + [0, 0, 0])[:3]
    high = sum(s >= 12 for s in savings)
    size = math.log1p(len(savings))
    return top[0], top[1], top[2], math.log1p(high), math.log1p(high) * size, size


def _parts(texts, most: int = 2_000_000) -> Iterator[list]:
    """Consecutive texts of some million characters together, so that one batch of long texts needs little memory."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text or "")
        if size >= most:
            yield part
            part, size = [], 0
    if part:
        yield part


GRAMS = 4, 6
MOST_LETTERS = 40
"""Letters of a word that are looked at when toxic passages are sought; scores use whole words."""


def _grams(word: bytes) -> list[tuple[int, bytes]]:
    """The letter sequences of a word between spaces, with their places."""
    w = b" " + word[:MOST_LETTERS] + b" "
    return [(i, w[i:i + size]) for size in GRAMS for i in range(len(w) - size + 1)]


def toxic_grams(toxic: list[set[bytes]], ordinary: list[set[bytes]]) -> set[bytes]:
    """The letter sequences that far more words of toxic documents hold than of ordinary ones.

    Words are counted, not documents: ordinary text has a word of a toxic stem
    by chance, and toxic text has several.
    """
    a, b = Counter(), Counter()
    for counts, documents in ((a, toxic), (b, ordinary)):
        for distinct in documents:
            for word in distinct:
                counts.update({g for _, g in _grams(word)})
    na, nb = len(toxic) + 1, len(ordinary) + 1
    least = max(4, 0.003 * na)
    return {g for g, n in a.items() if n >= least and n / na > 12 * (b[g] + 0.5) / nb}


def toxic_passages(toxic: list[set[bytes]], strong: set[bytes]) -> Counter:
    """The words or stems that make documents toxic, with their counts.

    Labels are of whole documents; a passage is what the strong sequences of a
    word cover, or the whole word where these are nearly all of it.
    """
    seen, found = Counter(), Counter()
    for distinct in toxic:
        seen.update(distinct)
    for word, n in seen.items():
        places = [(i, i + len(g)) for i, g in _grams(word) if g in strong]
        if places:
            padded = b" " + word[:MOST_LETTERS] + b" "
            start, end = min(i for i, _ in places), max(j for _, j in places)
            found[padded if end - start >= len(padded) - 3 else padded[start:end]] += n
    return found


def _trained(samples: list[bytes], size: int) -> bytes:
    """A zstandard dictionary; the samples themselves where they are too few to train one."""
    try:
        return zstandard.train_dictionary(size, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:] or b" " * 8


def _passage(part: bytes) -> bytes:
    """A word or stem as it stands in a window, without the bytes that depend on what follows a stem."""
    return _stretched(part)[:None if part.endswith(b" ") else -(STRETCH - 1) ** 2]


def _by_count(counts: Counter, most: int) -> list[tuple[bytes, int]]:
    return sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:most]


def fit(texts: list[str | None], labels: list[int]) -> Model:
    """Train both dictionaries on one half of the labelled texts and calibrate on the other.

    Without texts of both classes every score is the share of toxic texts
    (one half where there are none at all).
    """
    y = np.array(labels, float)
    base = (0.0,) * N_FEATURES + (math.log((y.sum() + 1) / (len(y) - y.sum() + 1)),)
    if not 0 < y.sum() < len(y):
        return Model(b" " * 8, b" " * 8, base)
    order = np.argsort(-y, kind="stable")
    halves = order[::2], order[1::2]
    sets = [(set(folded_words(texts[i])), y[i]) for i in halves[0]]
    bad, good = [s for s, t in sets if t], [s for s, t in sets if not t]
    strong = toxic_grams(bad, good)
    carriers = toxic_passages(bad, strong)
    usual = Counter()
    for s in good:
        usual.update(s)
    # A toxic stem that ordinary text has by chance would hide itself in both dictionaries.
    usual = Counter({w: n for w, n in usual.items() if not any(g in strong for _, g in _grams(w))})

    passages = [(_passage(w), n) for w, n in _by_count(carriers, 6000)]
    ordinary = [_stretched(b" " + w + b" ") for w, n in _by_count(usual, 40_000) for _ in range(min(n, 3))]
    toxic = [p for p, n in passages for _ in range(min(n, 30))]
    usual_text, toxic_text = _trained(ordinary, DICTIONARY), _trained(toxic, DICTIONARY)
    # Toxic text has the ordinary words too, so its compressor gets both; a saving then comes from toxic passages alone.
    model = Model(usual_text + toxic_text, usual_text)
    features = model.scorer()([texts[i] for i in halves[1]])
    return Model(model.toxic, model.ordinary, _logistic(features, y[halves[1]]))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> tuple[float, ...]:
    """Weights of a ridge logistic regression by Newton's method, the intercept last."""
    mean, spread = x.mean(0), x.std(0) + 1e-9
    z = np.c_[(x - mean) / spread, np.ones(len(x))]
    w = np.zeros(z.shape[1])
    penalty = ridge * len(x) * np.r_[np.full(x.shape[1], 0.1), 1e-6]
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve((z * (p * (1 - p) + 1e-9)[:, None]).T @ z + np.diag(penalty),
                               z.T @ (y - p) - penalty * w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    scaled = w[:-1] / spread
    return (*scaled, w[-1] - (scaled * mean).sum())


def held_out(doc_id: Column) -> Column:
    """True for the third of all documents whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def _distinct_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts as their distinct words in order, which is all that a model is fitted on."""
    for batch in batches:
        yield batch.assign(text=[b" ".join(sorted(set(folded_words(t)))).decode() for t in batch["text"]])


def _release_memory() -> None:
    """Give freed memory back to the system; the C library may otherwise keep it while the process lives."""
    if sys.platform == "linux" and (trim := getattr(ctypes.CDLL(None), "malloc_trim", None)):
        trim(0)


def fit_on(documents: DataFrame, labels: DataFrame) -> Model:
    """Fit on a sample of the labelled documents, up to FIT_DOCS of each class.

    Rows without text or label and held-out documents are not learnt from.
    The sample's memory is released at once, as later steps of a session need it.
    """
    model = fit(*_sample(documents, labels))
    _release_memory()
    return model


def _sample(documents: DataFrame, labels: DataFrame) -> tuple[list[str], list[int]]:
    """Texts and labels to fit on, drawn by a hash, so that reruns agree.

    Of each text, however long, only the distinct words are gathered.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select(
        F.col("doc_id").alias("_id"), F.col("toxic").alias("_toxic"), F.xxhash64("doc_id").alias("_draw"))
    chosen = None
    for value in (1, 0):
        part = known.where(F.col("_toxic") == value).orderBy("_draw", "_id").limit(FIT_DOCS)
        chosen = part if chosen is None else chosen.union(part)
    rows = (documents.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
            .where(F.col("text").isNotNull()).select("_draw", F.col("_toxic").cast("int").alias("_toxic"), "text")
            .mapInPandas(_distinct_words, "_draw long, _toxic int, text string").collect())
    rows.sort(key=lambda r: (r["_draw"], r["text"]))
    return [r["text"] for r in rows], [r["_toxic"] for r in rows]


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every row, from its whole text alone.

    A null or empty text gets the score of a document without words.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features = sent.value.scorer()
        for batch in batches:
            values = sent.value.score(features(batch["text"]))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "held_out": batch["held_out"], "score": values,
                                "predicted": (values >= THRESHOLD).astype("int32")})

    rows = documents.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(run, f"doc_id {kind}, held_out boolean, score double, predicted int")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of the corpus for toxicity."""
    documents = read_table(spark, folder, "documents")
    return score(documents, fit_on(documents, read_table(spark, folder, "labels")))
