"""Find licence notices in documents through a positional index of rare words.

The index holds the words of short licence phrases and of the notices that
licences ask authors to put into their files. Of the licence words that a
document has, the ones that the fewest documents have are looked up first.
Each place of such a word says where a notice would begin; places that agree on
the beginning are candidates. A candidate counts if the licence's key phrase
stands there and enough of the notice's words do.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.words import LOWER_ALNUM, small, words
from churnlens.sources.tables import read_table

#: Label and phrase that names a licence by itself.
PHRASES = [
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
]

#: Label, key phrase and the sentence that files under this licence carry.
NOTICES = [
    ("mit", "to deal in the software without restriction",
     "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
     "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("apache", "except in compliance with the license",
     "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "gnu general public license",
     "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
     "Free Software Foundation"),
    ("lgpl", "gnu lesser general public license",
     "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
     "the Free Software Foundation"),
    ("bsd", "redistribution and use in source and binary forms",
     "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
     "following conditions are met"),
    ("isc", "for any purpose with or without fee",
     "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("mpl", "mozilla public license",
     "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("unlicense", "free and unencumbered software",
     "This is free and unencumbered software released into the public domain"),
    ("cc", "creative commons", "This work is licensed under a Creative Commons Attribution"),
    ("cc", "cc by", "licensed under CC BY"),
]

FOUND = "array<struct<label:string,start:long,score:double,phrase:boolean>>"


class Template(NamedTuple):
    """A notice as words, the phrase that must stand in it, and how freely the rest may differ."""

    label: str
    words: tuple[bytes, ...]
    key: tuple[bytes, ...]
    slack: int
    least: float

    @property
    def phrase(self) -> bool:
        return self.words == self.key


def templates(slack: int = 4, least: float = 0.8) -> list[Template]:
    """All phrases, which must stand as they are, and notices, which may shift and lack some words."""
    phrases = [Template(label, tuple(words(text)), tuple(words(text)), 0, 1.0) for label, text in PHRASES]
    return phrases + [Template(label, tuple(words(text, LOWER_ALNUM)), tuple(words(key)), slack, least) for label, key, text in NOTICES]


def document_frequencies(texts: DataFrame, vocabulary: frozenset[bytes]) -> Counter:
    """How many of the texts have each word of the licences; at most one row per word reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in small(batches):
            for text in batch.column("text").to_pylist():
                found.update(vocabulary.intersection(words(text, LOWER_ALNUM)))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    rows = texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return Counter({bytes(row.word): row.n for row in rows})


class LicenseIndex:
    """Postings of each template: its words from rare to frequent, with their places in it."""

    def __init__(self, known: list[Template], frequency: Counter, rare: int = 6):
        self.known, self.rare = known, rare
        self.vocabulary = frozenset(word for template in known for word in template.words)
        self.postings = []
        for template in known:
            places = defaultdict(list)
            for offset, word in enumerate(template.words):
                places[word].append(offset)
            self.postings.append(sorted(places.items(), key=lambda item: (frequency[item[0]], item[0])))

    def search(self, tokens: list[bytes]) -> list[tuple[str, int, float, bool]]:
        """Label, first word, share of matching words and whether it is a mere phrase, of each notice."""
        present = self.vocabulary.intersection(tokens)
        able = [i for i, template in enumerate(self.known) if present.issuperset(template.key)]
        if not able:
            return []
        probes = {i: [(word, at) for word, at in self.postings[i] if word in present][: self.rare] for i in able}
        wanted = {word for found in probes.values() for word, _ in found}
        where = defaultdict(list)
        for position, word in enumerate(tokens):
            if word in wanted:
                where[word].append(position)
        return [match for i in able for match in self._matches(tokens, self.known[i], probes[i], where)]

    def _matches(self, tokens, template, probes, where) -> Iterator[tuple[str, int, float, bool]]:
        size, slack = len(template.words), template.slack
        votes = defaultdict(set)
        for word, offsets in probes:
            for offset in offsets:
                for position in where[word]:
                    votes[position - offset].add(word)
        need = len(probes) if template.phrase else max(1, len(probes) // 2)
        free = -size
        for start in sorted(votes):
            near = [votes[i] for i in range(start - slack, start + slack + 1) if i in votes]
            if start < free or len(votes[start]) < max(map(len, near)) or len(set().union(*near)) < need:
                continue
            begin = max(0, start)
            stretch = tokens[begin : begin + size + slack]
            width = len(template.key)
            if not any(tuple(stretch[i : i + width]) == template.key for i in range(len(stretch) - width + 1)):
                continue
            share = (Counter(template.words) & Counter(stretch)).total() / size
            if share >= template.least:
                free = begin + size
                yield template.label, begin, share, template.phrase


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_words`` and ``found``.

    ``found`` lists each licence phrase and notice with its label, the
    position of its first word, the share of its words that stand there and
    whether it is only a phrase. Null and empty texts have no words and
    nothing found. Each row counts by itself, whatever its id, and an empty
    table gives an empty result.
    """
    known = templates()
    vocabulary = frozenset(word for template in known for word in template.words)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    index = LicenseIndex(known, document_frequencies(rows.select("text"), vocabulary))
    shape = rows.select("id", F.lit(0).cast("long").alias("n_words"), F.array().cast(FOUND).alias("found")).schema
    entry = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("score", pa.float64()), ("phrase", pa.bool_())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            sizes, found = [], []
            for text in batch.column("text").to_pylist():
                tokens = words(text, LOWER_ALNUM)
                sizes.append(len(tokens))
                found.append([dict(zip(("label", "start", "score", "phrase"), match)) for match in index.search(tokens)])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(found, entry)], ["id", "n_words", "found"])

    return rows.mapInArrow(scan, shape).withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence labels of every document, and where licences are named in it."""
    phrases = F.filter("found", lambda match: match["phrase"])
    starts = F.transform(phrases, lambda match: match["start"])

    def labels(matches):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda match: match["label"]))), ",")

    return license_notices(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda match: match["score"])), F.lit(0.0)).alias("score"),
    )
