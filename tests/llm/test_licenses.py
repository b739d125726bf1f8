"""Test license detection against a brute-force phrase search."""

from __future__ import annotations

import math
import random
import re

import pytest

from airloom.llm import licenses
from airloom.llm.license_templates import NOTICES, Template
from tests.llm.inputs import documents, make_edge_case_documents, generate_text

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def brute_force_license_matches(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def findings(spark, *texts):
    return sorted(licenses.scan(documents(spark, enumerate(texts))).collect())


def test_finds_every_occurrence_of_base_phrases(spark):
    rng = random.Random(0)
    fragments = "CC cc by BY General_Public general license all\nrights rights reserved byé".split(
        " "
    )
    random_docs = [
        (i, "".join(rng.choice(fragments) + rng.choice(" -. ") for _ in range(60)))
        for i in range(150)
    ]
    rows = [
        *random_docs,
        *make_edge_case_documents(),
        (7, generate_text(7, 50_000) + " All rights reserved"),
    ]
    scanned = licenses.scan(documents(spark, rows)).collect()
    assert len(scanned) == len(rows)
    for row in scanned:
        actual = (
            row.n_words,
            row.n_base,
            row.first_word,
            row.last_word,
            row.base_labels,
        )
        assert actual == brute_force_license_matches(row.text)
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert row.score == (1 if row.n_base else 0) and row["a.b"] == "extra"


def test_detects_every_notice_embedded_in_text(spark):
    rows = findings(
        spark,
        *[
            f"{generate_text(1, 9)}\n{template.text.upper()}. The end"
            for template in NOTICES
        ],
    )
    for notice, row in zip(NOTICES, rows, strict=True):
        assert notice.label in row.labels.split(",") and row.score == 1


def test_fuzzy_match_requires_exact_key_phrases(spark):
    reworded, other_version, scattered = findings(
        spark,
        "Licensed to you under this Apache License (Version 2.0)",
        "Licensed under the Apache License, Version 1.1",
        f"Apache License {generate_text(2, 20)} licensed under the version 2.0",
    )
    assert [(match.word, match.label) for match in reworded.matches] == [
        (5, "apache-2.0")
    ]
    assert 0.7 <= reworded.score < 1
    assert other_version.labels == scattered.labels == ""


def test_idf_counts_each_term_once_per_document(spark):
    docs_df = documents(spark, [(1, "the the MIT"), (2, "The end"), (3, None)])
    weights = licenses.inverse_document_frequencies(docs_df, [b"the", b"mit", b"gnu"])
    expected = {
        b"the": 1 + math.log(4 / 3),
        b"mit": 1 + math.log(2),
        b"gnu": 1 + math.log(4),
    }
    assert weights == pytest.approx(expected)


def test_scan_handles_empty_input(spark):
    assert findings(spark) == []


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="no phrase"):
        licenses.scan(
            documents(spark, []), [Template("own", "free to use", ("to copy",))]
        )
