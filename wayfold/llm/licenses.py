"""License detection using ordered signature rules.

A single Aho-Corasick pass finds the keywords in a text, and only signatures with those keywords are
evaluated. Matches often overlap: "General Public License" is contained in "Lesser General Public
License, version 3". Overlaps are resolved by priority and containment.
"""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.llm import textarrays
from wayfold.llm.license_rules import SIGNATURES, Signature

_PHRASE_CONFIDENCE = 0.9
_NORMALISATION_TABLE = np.where(
    textarrays.ALPHANUMERIC, textarrays.LOWER_CASE, ord(" ")
).tobytes()


class Detection(NamedTuple):
    """A match over word offsets ``[start, end)``. ``pinned`` marks caller-supplied phrases."""

    start: int
    end: int
    label: str
    confidence: float
    pinned: bool


_DETECTION_SCHEMA = (
    "struct<start:bigint, end:bigint, label:string, confidence:double, pinned:boolean>"
)


def _normalise_text(text: bytes) -> str:
    return b" ".join(text.translate(_NORMALISATION_TABLE).split()).decode()


class LicenseScanner:
    """Matches signatures and literal phrases using a keyword prefilter."""

    def __init__(
        self, signatures: Sequence[Signature], phrases: Mapping[str, str]
    ) -> None:
        normalised = [
            (_normalise_text(phrase.encode()), label)
            for phrase, label in phrases.items()
        ]
        self._n_pinned = len(normalised)
        self._rules = [
            *(
                Signature(label, phrase, re.escape(phrase), _PHRASE_CONFIDENCE)
                for phrase, label in normalised
            ),
            *signatures,
        ]
        rule_ids_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(self._rules):
            rule_ids_by_keyword[rule.keyword].append(rule_id)
        if not rule_ids_by_keyword or "" in rule_ids_by_keyword:
            raise ValueError("A scan needs a rule, and every rule needs a word")
        self._keywords = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self._keywords.add_word(keyword, rule_ids)
        self._keywords.make_automaton()

    def scan(self, text: bytes) -> list[Detection]:
        """Return the detections that remain after overlap resolution, sorted by position."""
        normalised = f" {_normalise_text(text)} "
        candidate_ids = {
            rule_id
            for _, rule_ids in self._keywords.iter(normalised)
            for rule_id in rule_ids
        }
        detections = [
            match
            for rule_id in sorted(candidate_ids)
            for match in self._matches(rule_id, normalised)
        ]
        pinned = [detection for detection in detections if detection.pinned]
        return sorted(pinned + _resolve_overlaps(detections[len(pinned) :]))

    def _matches(self, rule_id: int, normalised: str) -> list[Detection]:
        rule = self._rules[rule_id]
        pinned = rule_id < self._n_pinned
        matches, start, char_offset = [], 0, 0
        for match in re.finditer(f" (?=({rule.pattern}) )", normalised):
            start += normalised.count(" ", char_offset, match.start())
            char_offset = match.start()
            end = start + match[1].count(" ") + 1
            matches.append(Detection(start, end, rule.label, rule.confidence, pinned))
        return matches


def _resolve_overlaps(detections: list[Detection]) -> list[Detection]:
    """Greedily select detections by highest confidence, then longest span, then rule order.

    A detection is suppressed if an accepted one contains it, or overlaps it with higher confidence.
    Detections with equal confidence that only partially overlap are both kept.
    """
    accepted_by_word: dict[int, list[Detection]] = defaultdict(list)
    accepted = []
    for candidate in sorted(detections, key=lambda d: (-d.confidence, d.start - d.end)):
        overlapping = (
            other
            for i in range(candidate.start, candidate.end)
            for other in accepted_by_word[i]
        )
        if not any(
            other.confidence > candidate.confidence
            or (other.start <= candidate.start and candidate.end <= other.end)
            for other in overlapping
        ):
            accepted.append(candidate)
            for i in range(candidate.start, candidate.end):
                accepted_by_word[i].append(candidate)
    return accepted


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] | None = None,
    signatures: Sequence[Signature] = SIGNATURES,
) -> DataFrame:
    """Scan the full ``text`` and add ``detections``, sorted distinct ``labels`` and a ``score``.

    Words are runs of ASCII letters, digits and non-ASCII characters with A-Z lower-cased, indexed
    from 0. ``phrases`` maps additional literal phrases to labels; every occurrence is reported as
    ``pinned``, regardless of overlaps. The score is the highest confidence, or 0 without detections.
    If signatures with equal confidence match the same span, the earlier rule takes precedence.

    Null and empty texts have no detections. Only ``text`` is read, so duplicate rows get identical
    results and nulls in other columns have no effect. Existing ``detections``, ``labels`` and
    ``score`` columns are overwritten. Empty input returns an empty DataFrame.
    """
    scanner = LicenseScanner(signatures, phrases or {})

    def scan_batch(texts: pa.Array) -> list[list[list[Detection]]]:
        return [list(map(scanner.scan, textarrays.as_bytes(texts)))]

    scanned = textarrays.with_computed_columns(
        docs, scan_batch, f"detections array<{_DETECTION_SCHEMA}>", "text"
    )
    return scanned.withColumns(
        {
            "labels": F.sort_array(F.array_distinct("detections.label")),
            "score": F.zeroifnull(F.array_max("detections.confidence")),
        }
    )
