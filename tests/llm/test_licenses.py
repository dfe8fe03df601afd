import re

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    corpus,
    split_normalised_words,
    generate_text,
)
from wayfold.llm import queries
from wayfold.llm.license_rules import SIGNATURES
from wayfold.llm.licenses import LicenseScanner, scan_licenses

# Synthetic license notices for testing; none of them applies to this file.
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2-or-later"],
    "the GNU Lesser General Public License, version 3": ["lgpl-3"],
    "the GNU Affero General Public License": ["agpl"],
    "GNU General Public License as published by the Free Software Foundation; either version 2 "
    "of the License, or (at your option) any later version": ["gpl-2-or-later"],
    "dual: GPLv3 / Apache License, Version 2.0": ["gpl-3", "apache-2"],
    "CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "Creative Commons Attribution-ShareAlike 4.0": ["cc-by-sa"],
    "https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "Namensnennung - Nicht-kommerziell 3.0": ["cc-by-nc"],
    "the 3-Clause BSD License. All rights reserved.": [
        "bsd-3-clause",
        "all-rights-reserved",
    ],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "This Source Code Form is subject to the terms of "
    "the Mozilla Public License, v. 2.0.": ["mpl-2"],
    "Please submit license plates, cc by Friday. Er kam mit Lizenz.": [],
    "With some artistic license, an Apache helicopter": [],
}


@pytest.mark.parametrize(("notice", "labels"), NOTICES.items())
def test_most_specific_signature_takes_precedence(notice, labels):
    assert [
        match.label for match in LicenseScanner(SIGNATURES, {}).scan(notice.encode())
    ] == labels


def test_every_signature_requires_its_keyword():
    assert len(SIGNATURES) > 250
    for signature in SIGNATURES:
        re.compile(signature.pattern)
        required, n_groups = signature.pattern, 1
        while n_groups:
            required, n_groups = re.subn(r"\([^()]*\)", "#", required)
        assert "|" not in required, signature
        assert signature.keyword in re.sub(r".[?*]", "#", required), signature


def test_counts_every_license_phrase_occurrence(spark, tmp_path, small_texts):
    edge_cases = ["cc by nc cc-BY_nc-sa", "occ by nc, cc by ncé"]
    edge_cases += ["Apache\nLicense version 2.0, not Apache license version 20"]
    texts = [
        *small_texts,
        *EDGE_CASE_TEXTS,
        *edge_cases,
        f"{generate_text(1, 200_000)} Under the MIT license",
    ]
    docs = corpus(spark, texts).selectExpr(
        "*", "'' AS lang", "'' AS source", "0 AS n_chars"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    phrases = [
        (phrase.split(), label) for phrase, label in queries.LICENSE_PHRASES.items()
    ]
    for row, text in zip(
        collect_sorted_by_id(queries.license_scan(spark, str(tmp_path))),
        texts,
        strict=True,
    ):
        words = split_normalised_words(text)
        matches = {
            start: label
            for phrase, label in phrases
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        }
        bounds = min(matches, default=None), max(matches, default=None)
        assert row[1:6] == (
            len(words),
            len(matches),
            *bounds,
            ",".join(sorted(set(matches.values()))),
        )
        assert set(matches.values()) <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(spark):
    docs = corpus(spark, ["a WTFPL"] * 2).withColumns(
        {"doc_id": F.lit(None), "labels": F.lit(7)}
    )
    actual = [
        (row.labels, row.detections[0][:2]) for row in scan_licenses(docs).collect()
    ]
    assert actual == [(["wtfpl"], (1, 2))] * 2
    assert scan_licenses(corpus(spark, [])).count() == 0
