"""License notices in texts, by exact phrases and by set similarity to templates.

A block of neighbouring words matches a template when it holds at least
``containment`` of the template's distinct words and every phrase that tells the
license from its relatives, such as the version number.  A block may span line
ends, and is at most ``SPREAD`` times as long as the template.

This is an exact set-similarity join.  Template words are ordered by how often the
corpus has them, rarest first; a matching block holds one of the template's first
``size - needed + 1`` words.  Only texts with such a rare word are compared, by
moving a block over the places of the template's words.  Templates are few and
fixed, so their words may be sent to every task; texts never move.

Defined cases: a null text has no words and no labels; rows that repeat a
``doc_id`` are read as one document; a template without words never matches.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter, deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import RunTables
from starmart.llm.words import NOT_IN_A_TERM, terms

#: Phrases that name a license by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Notices that the licenses' publishers ask authors to use, and patterns of phrases that no other license's notice has.
TEMPLATES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction", ()),
    ("apache-2", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License", ("apache license (version |v ?)?2",)),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", ()),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3", ("gnu general public license", "(version |v ?)3")),
    ("gpl-3", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License", ("gnu general public license", "(version |v ?)3")),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ("mozilla public license (version |v ?)?2",)),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", ("attribution non ?commercial(?! share ?alike| no ?deriv)",)),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", ("attribution share ?alike",)),
]

#: Longest block that is compared with a template, in lengths of the template.
SPREAD = 1.5


def _phrase_starts(words: Column, joined: Column, phrase: str) -> Column:
    """First word positions of ``phrase``; words are looked at only where the text holds it."""
    parts = phrase.split(" ")
    wanted = F.array(*[F.lit(p) for p in parts])
    last = F.size(words) - len(parts)
    places = F.filter(F.sequence(F.lit(0), last), lambda i: F.slice(words, i + 1, len(parts)) == wanted)
    return F.when(F.contains(joined, F.lit(f" {phrase} ")), places).otherwise(F.array().cast("array<int>"))


def phrase_places(docs: DataFrame, phrases: dict[str, str], id_col: str, text_col: str) -> DataFrame:
    """``(doc_id, n_words, starts, base_labels)`` of every text."""
    words = F.coalesce(terms(F.col(text_col)), F.array().cast("array<string>"))
    read = docs.select(F.col(id_col).alias("doc_id"), words.alias("words"))
    read = read.withColumn("joined", F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")))
    found = read.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        *[_phrase_starts(F.col("words"), F.col("joined"), p).alias(f"p{i}") for i, p in enumerate(phrases)],
    )
    labels = [F.when(F.size(f"p{i}") > 0, F.lit(label)) for i, label in enumerate(phrases.values())]
    return found.select(
        "doc_id",
        "n_words",
        F.concat(*[F.col(f"p{i}") for i in range(len(phrases))]).alias("starts"),
        F.array_compact(F.array(*labels)).alias("base_labels"),
    )


class _Template:
    """Words of a notice, how many of them a block needs, and the phrases it needs."""

    def __init__(self, label: str, notice: str, phrases: tuple[str, ...], containment: float):
        words = re.sub(NOT_IN_A_TERM, " ", notice.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))).split(" ")
        words = [w for w in words if w]
        self.label, self.words, self.width = label, frozenset(words), math.ceil(SPREAD * len(words))
        self.needed = math.ceil(len(self.words) * containment - 1e-9)
        self.phrases = [re.compile(rf" {p} ") for p in phrases]

    def rare_words(self, frequency: dict[str, int]) -> list[str]:
        ordered = sorted(self.words, key=lambda w: (frequency.get(w, 0), w))
        return ordered[: len(ordered) - self.needed + 1]

    def best_block(self, words: list[str]) -> float:
        """Largest containment of a block that meets the template, or zero."""
        block, held, best = deque(), Counter(), 0
        for place, word in enumerate(words):
            if word not in self.words:
                continue
            block.append(place)
            held[word] += 1
            while block[0] <= place - self.width:
                gone = words[block.popleft()]
                held[gone] -= 1
                if not held[gone]:
                    del held[gone]
            if len(held) >= max(self.needed, best + 1):
                text = f" {' '.join(words[block[0] : place + 2])} "  # a version such as "v3" may follow the last word
                if all(p.search(text) for p in self.phrases):
                    best = len(held)
        return best / len(self.words)


def template_matches(
    docs: DataFrame, templates: list[tuple[str, str, tuple[str, ...]]], containment: float, id_col: str, text_col: str
) -> DataFrame:
    """``(doc_id, label, containment)`` of every text and each template that it has a block of."""
    listed = [t for t in (_Template(*t, containment) for t in templates) if t.words]
    texts = docs.select(F.col(id_col).alias("doc_id"), terms(F.col(text_col)).alias("words"))
    vocabulary = docs.sparkSession.createDataFrame([(w,) for w in sorted({w for t in listed for w in t.words})], "word string")
    counts = texts.select(F.explode("words").alias("word")).join(F.broadcast(vocabulary), "word").groupBy("word").count()
    frequency = {r["word"]: r["count"] for r in counts.collect()}  # one row per template word at most
    rare = F.array(*[F.lit(w) for w in sorted({w for t in listed for w in t.rare_words(frequency)})]).cast("array<string>")

    @F.pandas_udf("array<struct<label:string,containment:double>>")
    def matches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            split = [text.split(" ") for text in batch]
            found = [[(t.label, t.best_block(words)) for t in listed if len(t.words.intersection(words)) >= t.needed] for words in split]
            yield pd.Series([[{"label": n, "containment": c} for n, c in row if c > 0] for row in found], dtype=object)

    hopeful = texts.where(F.arrays_overlap("words", rare)).select("doc_id", F.array_join("words", " ").alias("joined"))
    return hopeful.select("doc_id", F.explode(matches("joined")).alias("match")).select("doc_id", "match.label", "match.containment")


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    templates: list[tuple[str, str, tuple[str, ...]]] = TEMPLATES,
    containment: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Phrase places, labels and the best template containment of every document."""
    tables = RunTables(docs.sparkSession, "license-labels")
    matches = template_matches(docs, templates, containment, id_col, text_col)
    matched = tables.keep(
        matches.groupBy("doc_id").agg(F.collect_set("label").alias("template_labels"), F.max("containment").alias("best")), "matched"
    )
    places = phrase_places(docs, phrases, id_col, text_col).join(matched, "doc_id", "left")
    every = F.array_union("base_labels", F.coalesce("template_labels", F.array().cast("array<string>")))
    return places.select(
        "doc_id",
        "n_words",
        F.size("starts").cast("long").alias("n_base"),
        F.array_min("starts").cast("long").alias("first_word"),
        F.array_max("starts").cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base_labels")), ",").alias("base_labels"),
        F.array_join(F.array_sort(every), ",").alias("labels"),
        F.when(F.size("starts") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
    )
