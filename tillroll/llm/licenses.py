"""License scan by an exact set-similarity join.

A template matches where a block of a text holds at least 80 % of its distinct
words. Template words are ordered by how many documents hold them. A block that
misses the rarest words of a template can't reach the threshold, so an index of
these words joins each text with the templates it may quote, and only blocks
around such a word are compared (prefix filter), only in texts that are
long enough (length filter), and only while the words that are still to come
can reach the threshold (positional filter). No matching block is lost.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import folded_words, read_table

CONTAINMENT = 0.8

# Phrases whose places are always counted, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Labels and characteristic sentences of common licenses.
TEMPLATES = (
    ("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("boost", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license to use, reproduce, display, distribute, execute, and transmit the Software"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("bsd", "This software is provided by the copyright holders and contributors \"as is\" and any express or implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc0", "To the extent possible under law, the author has dedicated all copyright and related and neighboring rights to this software to the public domain worldwide"),
    ("epl", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software"),
)


class Template:
    """A license text as distinct words, the globally rarest first."""

    def __init__(self, label: str, text: str, frequency: dict[bytes, int]):
        words = folded_words(text)
        self.label = label
        self.words = sorted(set(words), key=lambda w: (frequency.get(w, 0), w))
        self.needed = math.ceil(CONTAINMENT * len(self.words))
        self.prefix = self.words[:len(self.words) - self.needed + 1]
        self.block = math.ceil(len(words) / CONTAINMENT)

    def best(self, words: list[bytes], distinct: set[bytes]) -> float:
        """The largest containment over all blocks of a text, 0 where none reaches the threshold."""
        if len(words) < self.needed or distinct.isdisjoint(self.prefix):
            return 0.0
        missing = 0
        for word in self.words:
            missing += word not in distinct
            if missing > len(self.words) - self.needed:
                return 0.0
        rare, rank = set(self.prefix), set(self.words)
        most = 0
        places = [i for i, w in enumerate(words) if w in rare]
        # Runs of words within a block's length of a prefix word; within a run, a window slides over the template's words.
        runs: list[list[int]] = []
        for i in places:
            start, end = max(0, i - self.block + 1), min(len(words), i + self.block)
            if runs and start <= runs[-1][1]:
                runs[-1][1] = end
            else:
                runs.append([start, end])
        for start, end in runs:
            inside: Counter = Counter()
            for i in range(start, end):
                if words[i] in rank:
                    inside[words[i]] += 1
                out = i - self.block
                if out >= start and words[out] in rank:
                    inside[words[out]] -= 1
                    if not inside[words[out]]:
                        del inside[words[out]]
                most = max(most, len(inside))
        return most / len(self.words) if most >= self.needed else 0.0


def prefix_index(templates: list[Template]) -> dict[bytes, list[Template]]:
    """The templates that have a word in their prefix."""
    index = defaultdict(list)
    for template in templates:
        for word in template.prefix:
            index[word].append(template)
    return dict(index)


def quoted(words: list[bytes], distinct: set[bytes], index: dict[bytes, list[Template]]) -> dict[str, float]:
    """The labels of matching templates with their largest containment."""
    found: dict[str, float] = {}
    for template in {t for word in distinct.intersection(index) for t in index[word]}:
        share = template.best(words, distinct)
        if share:
            found[template.label] = max(share, found.get(template.label, 0.0))
    return found


def word_frequency(documents: DataFrame, templates: Sequence[tuple[str, str]]) -> dict[bytes, int]:
    """How many documents hold each template word; the template vocabulary bounds what is gathered."""
    vocabulary = frozenset(w for _, text in templates for w in folded_words(text))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                total.update(vocabulary.intersection(folded_words(text)))
        yield pd.DataFrame({"word": [w.decode() for w in total], "n": list(total.values())}).astype({"word": str, "n": "int64"})

    rows = documents.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {r["word"].encode(): r["n"] for r in rows}


def _places(words: list[bytes]) -> list[tuple[int, str]]:
    """The first word and the label of each place of a phrase."""
    joined, found = b" " + b" ".join(words) + b" ", []
    for phrase, label in PHRASES.items():
        sought = f" {phrase} ".encode()
        at, seen, counted = joined.find(sought), 0, 0
        while at >= 0:
            seen += joined.count(b" ", counted, at)
            counted = at
            found.append((seen, label))
            at = joined.find(sought, at + 1)
    return found


def scan(documents: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """The licenses that each row's whole text names or quotes; a null text is empty.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the
    phrases, ``labels`` of phrases and templates. ``score`` is 1 with a phrase,
    else the largest containment of a template that matches, else 0.
    ``templates`` are labels and texts, whole licenses or parts of them.
    """
    frequency = word_frequency(documents, templates)
    index = prefix_index([Template(label, text, frequency) for label, text in templates if folded_words(text)])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = folded_words(text)
                distinct = set(words)
                places = [] if distinct.isdisjoint((b"license", b"cc")) else _places(words)
                starts, base = [p for p, _ in places], {label for _, label in places}
                more = quoted(words, distinct, index)
                rows.append((len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
                             ",".join(sorted(base | more.keys())), 1.0 if base else max(more.values(), default=0.0)))
            frame = pd.DataFrame(rows, columns=["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])
            yield frame.astype({"first_word": "Int64", "last_word": "Int64"}).assign(doc_id=batch["doc_id"].values)

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, doc_id {kind}"
    return documents.select("doc_id", "text").mapInPandas(run, schema).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Find the licenses in every document of the corpus."""
    return scan(read_table(spark, folder, "documents"))
