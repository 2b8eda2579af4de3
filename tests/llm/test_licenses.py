"""Test license signatures on synthetic notices, and the scanner against a brute-force scan."""

from __future__ import annotations

import random
import re

import pytest

from chartlake.llm import queries
from chartlake.llm.license_signatures import BASE_PHRASES, SIGNATURES, Signature
from chartlake.llm.licenses import scan_licenses
from tests.llm.support import DOCUMENT_SCHEMA, words_of
from tests.support import get_final_plan, collect_sorted_rows

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "apache-2.0",
    "Released under the MIT Licence.": "mit",
    "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
    "SPDX-License-Identifier: Homemade": "unknown-license",
    "Licensed under CC BY-NC-SA 4.0.": "cc-by,cc-by-nc-sa",
    "See https://creativecommons.org/licenses/by-nd/4.0/": "cc-by-nd",
    "Under the GNU General Public License, version 3.": "gpl,gpl-3.0",
    "GNU Lesser General Public License as published by the Free Software Foundation;"
    " either version 2.1": "gpl,lgpl-2.1",
    "Copyright (c) 2024 Nobody. ALL RIGHTS\nRESERVED": "copyright,reserved",
    "Tous droits réservés": "reserved",
    "Dual: GPLv2 or MPL-2.0": "gpl-2.0,mpl-2.0",
    "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
    "Er kommt mit, and the general public licenses nothing, acc by all rights.": "",
    "all\N{NO-BREAK SPACE}rights reserved, all r\N{LATIN SMALL LETTER DOTLESS I}ghts reserved": "",
    "": "",
    None: "",
}


def expected_base_findings(doc_id: int, text: str | None) -> tuple:
    words = words_of(text, WORD_PATTERN)
    matches = [
        (start, label)
        for start in range(len(words))
        for label, phrase, *_ in BASE_PHRASES
        if " ".join(words[start : start + phrase.count(" ") + 1]) == phrase
    ]
    starts = [start for start, _ in matches] or [None]
    labels = ",".join(sorted({label for _, label in matches}))
    return doc_id, len(words), len(matches), starts[0], starts[-1], labels


def test_notices_get_most_specific_label(spark, frame, corpus):
    corpus_dir = corpus(documents=frame(DOCUMENT_SCHEMA, enumerate(NOTICES)))
    findings = collect_sorted_rows(queries.license_findings(spark, corpus_dir))
    assert [row[6] for row in findings] == list(NOTICES.values())
    assert [row[:6] for row in findings] == [
        expected_base_findings(*row) for row in enumerate(NOTICES)
    ]
    assert all(
        0 < score < 1 if labels else score == 0 for *_, labels, score in findings
    )


def test_scans_sample_without_python_udfs_or_shuffle(spark, sample_delivery):
    findings = queries.license_findings(spark, sample_delivery)
    docs = collect_sorted_rows(
        queries.read_table(spark, sample_delivery, "documents"), "doc_id", "text"
    )
    assert [row[:6] for row in collect_sorted_rows(findings)] == [
        expected_base_findings(*row) for row in docs
    ]
    assert not re.search("Exchange|Python|Arrow|Pandas", get_final_plan(findings))


def test_keyword_prefilter_misses_no_matches(frame):
    rng = random.Random(1)
    literal_patterns = [
        rule.pattern for rule in SIGNATURES if re.fullmatch(r"[\w ]+", rule.pattern)
    ]
    fragments = [*literal_patterns, *filter(None, NOTICES)]
    words = words_of(" ".join(rng.sample(fragments, len(fragments))), WORD_PATTERN)
    rules = [
        (rule.label, re.compile(f"(?:{rule.pattern})(?= |$)")) for rule in SIGNATURES
    ]
    expected = [
        (start, start + len(match[0].split()), label)
        for start, suffix in enumerate(
            " ".join(words[start:]) for start in range(len(words))
        )
        for label, regex in rules
        if (match := regex.match(suffix))
    ]
    scanned = scan_licenses(frame(DOCUMENT_SCHEMA, [(1, " ".join(words))]), phrases=())
    detections = scanned.selectExpr("inline(detections)")
    assert collect_sorted_rows(detections, "start", "stop", "label") == sorted(expected)


def test_resolves_overlapping_matches_by_priority_containment_and_order(frame):
    priorities = {
        "a b": 1,
        "b c": 2,
        "c d e": 2,
        "d": 2,
        "e f": 2,
        "g h i": 1,
        "h": 3,
        "j": 1,
    }
    rules = [
        Signature(pattern, pattern, priority, 0.5)
        for pattern, priority in priorities.items()
    ]
    rules.append(Signature("listed later", "j", 1, 0.5))
    scanned = scan_licenses(
        frame(DOCUMENT_SCHEMA, [(1, "a b c d e f g h i j")]), rules, ()
    )
    assert scanned.first().labels == ["b c", "c d e", "e f", "h", "j"]


def test_counts_every_match_in_text_of_repeated_notices(spark, frame, corpus):
    corpus_dir = corpus(documents=frame(DOCUMENT_SCHEMA, [(1, "CC-BY " * 20_000)]))
    [row] = collect_sorted_rows(queries.license_findings(spark, corpus_dir))
    assert row[1:7] == (40_000, 20_000, 0, 39_998, "cc-by", "cc-by")


def test_rejects_signature_without_keyword(frame):
    with pytest.raises(ValueError, match="plain word"):
        scan_licenses(frame(DOCUMENT_SCHEMA, []), [Signature("x", "l?gpl", 1, 0.5)])
