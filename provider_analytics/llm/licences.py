"""Finds licence names and licence notices in texts by a positional index of rare words.

Each known notice is indexed by its words that fewest documents hold, with
their positions.  Where two or more of them stand in a text at the notice's own
distances, the notice's key phrases are looked up in their places, and the share
of all its words found there rates the match.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from provider_analytics.llm import tables

#: What separates words, once A-Z are lower-cased: all ASCII but digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Notice(NamedTuple):
    """A licence's label, a text that states it, and the phrases that must stand in their places."""

    label: str
    text: str
    phrases: tuple[str, ...]


#: Names of licences: found wherever their words stand side by side.
NAMES = [Notice(label, name, (name,)) for label, name in [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]]

#: Sentences by which authors put a work under a licence.
NOTICES = [
    Notice("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License", ("apache license",)),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", ("source and binary forms",)),
    Notice("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License", ("creative commons attribution",)),
    Notice("cc-by-nc", "Licensed under CC BY-NC 4.0", ("cc by nc",)),
    Notice("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License", ("free software", "redistribute it")),
    Notice("isc", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted", ("with or without fee",)),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", ("hereby granted free of charge",)),
    Notice("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ("mozilla public license",)),
]


def _split(text: str) -> list[str]:
    return [w for w in re.split(BETWEEN_WORDS, text.lower()) if w]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(tables.ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS, -1), "")


def _strings(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def document_counts(texts: DataFrame, words: set[str]) -> dict[str, int]:
    """How many documents hold each of the given words; ``texts`` has the column ``words``."""
    held = texts.select(F.explode(F.array_intersect("words", _strings(sorted(words)))).alias("word"))
    return {row["word"]: row["count"] for row in held.groupBy("word").count().collect()}


def _phrase_places(words: list[str], phrases: tuple[str, ...]) -> list[tuple[int, list[str]]]:
    """Each phrase's words and where they stand in the notice."""
    found = []
    for phrase in map(_split, phrases):
        found.append((next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase), phrase))
    return found


def _places(notice: Notice, named: bool, rare: set[str]) -> Column:
    """Where ``notice`` stands in the column ``words``, given the places of indexed words in ``indexed``."""
    template = _split(notice.text)
    shifted = lambda at, word: F.transform(F.filter("indexed", lambda i: i["word"] == word), lambda i: i["at"] - at)
    starts = F.array_sort(F.concat(*[shifted(at, word) for at, word in enumerate(template) if word in rare]))
    # A start that two indexed words agree on comes up twice in a row.
    agreed = F.array_distinct(F.filter(starts, lambda start, i: start == F.get(starts, i + 1)))

    def verified(start: Column) -> Column:
        stands = F.lit(True)
        for at, phrase in _phrase_places(template, notice.phrases):
            place = F.greatest(start + at + 1, F.lit(1))
            stands = stands & (start + at >= 0) & (F.slice("words", place, F.lit(len(phrase))) == _strings(phrase))
        return stands

    def place(start: Column) -> Column:
        there = F.filter(_strings(template), lambda word, i: F.get(F.col("words"), start + i) == word)
        return F.struct(
            F.lit(notice.label).alias("label"), F.lit(named).alias("named"), start.alias("start"), (F.size(there) / len(template)).alias("share")
        )

    return F.transform(F.filter(agreed, verified), place)


def find_licences(
    documents: DataFrame, names: list[Notice] = NAMES, notices: list[Notice] = NOTICES, indexed_words: int = 4, text_column: str = "text"
) -> DataFrame:
    """``documents`` with ``n_words`` and ``licences``, an array of (label, named, start, share).

    ``start`` is the number of the word, from 0, at which the name (``named``)
    or notice begins; it is negative where a text holds only a notice's later
    part.  ``share`` is how much of it stands there, up to 1.  A notice is
    indexed by ``indexed_words`` words (2 or more), a name by all of its own.
    A notice with changed words is found as long as two indexed words and the
    key phrases keep their distances.

    Null and empty texts have no words and no licences.  Rows, repeated ones
    too, and other columns stay as they are; input columns of the two new names
    are replaced, ``words`` and ``indexed`` as well.
    """
    kept = [c for c in documents.columns if c.lower() not in ("n_words", "licences", "words", "indexed")]
    texts = documents.select(*kept, _words(F.col(text_column)).alias("words"))
    known = [(n, True) for n in names] + [(n, False) for n in notices]
    counts = document_counts(texts, {word for notice, _ in known for word in _split(notice.text)})
    rare = []
    for notice, named in known:
        by_count = sorted(set(_split(notice.text)), key=lambda word: (counts.get(word, 0), word))
        rare.append(set(by_count if named else by_count[:indexed_words]))
    index = sorted(set().union(*rare))
    found = F.filter(
        F.transform("words", lambda word, i: F.when(word.isin(index), F.struct(i.alias("at"), word.alias("word")))), lambda i: i.isNotNull()
    )
    placed = texts.withColumn("indexed", F.when(F.arrays_overlap("words", _strings(index)), found))
    every = F.concat(*[_places(notice, named, words) for (notice, named), words in zip(known, rare)])
    none = F.array().cast("array<struct<label:string,named:boolean,start:int,share:double>>")
    return placed.select(*kept, F.size("words").alias("n_words"), F.when(F.col("indexed").isNotNull(), every).otherwise(none).alias("licences"))


def licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, where licence names stand, and the licences that names alone and all notices give."""
    found = find_licences(tables.read(spark, folder, "documents").select("doc_id", "text"))
    named = F.filter("licences", lambda x: x["named"])
    starts = F.transform(named, lambda x: x["start"].cast("long"))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x["label"]))), ",")
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(named).alias("base_labels"), labels(F.col("licences")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licences", lambda x: x["share"])), F.lit(0.0)).alias("score"),
    )
