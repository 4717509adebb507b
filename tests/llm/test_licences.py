"""Licence names and notices, on texts made up for the test."""

from __future__ import annotations

import re

import pytest

from provider_analytics.llm import licences
from provider_analytics.llm.licences import Notice

MIT = next(n.text for n in licences.NOTICES if n.label == "mit")
GPL = next(n.text for n in licences.NOTICES if n.label == "gpl")
TEXTS = [
    None, "", " \n", "MIT License", "under the MIT-License, the mit license; the SMIT license and mit licenses",
    "General Public. LICENSE general public general public license", "apache\nlicense " * 50, "é mit license",
    "license mit license apache", f"Start. {MIT.upper()}. End", MIT.replace("person", "company"), MIT.replace("hereby", "not"),
    f"{GPL} {GPL}", " ".join(reversed(MIT.split())), "word " * 20000 + "mit license", MIT.split("granted, ")[1],
]


@pytest.fixture(scope="module")
def found(spark):
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id int, text string, words string")
    return {r.doc_id: r for r in licences.find_licences(rows.union(rows)).collect()}


def test_names_stand_wherever_their_words_do(found):
    phrases = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = {
            (label, at) for label, phrase in phrases.items() for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.split()
        }
        assert found[i].n_words == len(words)
        assert {(x.label, x.start) for x in found[i].licences if x.named} == places
        assert all(x.share == 1 for x in found[i].licences if x.named)


def test_notices_may_be_edited_but_for_their_key_phrases(found):
    notices = {i: [(x.label, x.start, round(x.share, 2)) for x in row.licences if not x.named] for i, row in found.items()}
    assert notices[9] == [("mit", 1, 1.0)]
    assert notices[10] == [("mit", 0, 0.95)]
    assert notices[11] == notices[13] == notices[15] == []
    assert [x[0] for x in notices[12]] == ["gpl", "gpl"]


def test_own_notices_and_empty_tables(spark):
    own = [Notice("house", "for internal use only", ("internal use",))]
    rows = spark.createDataFrame([("For internal use only!",), ("internal",)], "text string")
    labels = [[x.label for x in r.licences] for r in licences.find_licences(rows, notices=own).collect()]
    assert labels == [["house"], []]
    assert licences.find_licences(rows.limit(0)).collect() == []
