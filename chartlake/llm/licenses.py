"""License detection with prioritised signatures, using built-in Spark functions and no shuffle."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.llm.documents import ascii_lower, text_or_empty
from chartlake.llm.license_signatures import BASE_PHRASES, SIGNATURES, Signature
from chartlake.operators.staging import prevent_recomputation

# No signature may match more words than this.
MAX_SIGNATURE_WORDS = 24

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_SCHEMA = "struct<label: string, regex: string, priority: int, confidence: double, base: boolean>"


def scan_licenses(
    docs: DataFrame,
    signatures: Sequence[Signature] = SIGNATURES,
    phrases: Sequence[Signature] = BASE_PHRASES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, license ``detections``, ``labels`` and ``score`` per row.

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased. A
    signature is evaluated only where its keyword occurs, so texts without keywords need just one
    pass over their words. A detection has a ``label``, a zero-based word span from ``start`` to
    ``stop`` (exclusive), a ``priority``, a ``confidence``, and flags for whether it comes from a
    ``base`` phrase and whether it is ``suppressed``.

    Matches starting at the same word are ranked by highest priority, then most words, then earliest
    signature. The best suppresses the others at that position, lower-priority matches it overlaps,
    and equal-priority matches it contains. ``labels`` holds the sorted, distinct labels of matched
    ``phrases`` and unsuppressed detections; ``score`` is their maximum confidence.

    A null or empty text has no words, no labels and a score of 0. Runtime is linear in text
    length. Every input row produces a result, including rows with null or duplicate ids.
    """
    keywords, rules = _rules_by_keyword(signatures, phrases)
    words, found_keywords, match_groups, best_matches = map(
        F.col, ("words", "present", "places", "best")
    )

    def find_matches_at(start: Column) -> Column:
        passage = F.array_join(F.slice(words, start + 1, MAX_SIGNATURE_WORDS), " ")

        def apply_rule(rule: Column) -> Column:
            length = F.array_size(F.split(F.regexp_substr(passage, rule["regex"]), " "))
            fields = (
                rule[name].alias(name) for name in ("priority", "confidence", "base")
            )
            span = start.alias("start"), (start + length).alias("stop")
            return F.struct(rule["label"].alias("label"), *span, *fields)

        return F.filter(
            F.transform(rules[words[start]], apply_rule),
            lambda m: m["stop"].isNotNull(),
        )

    def flag_suppressed(matches: Column, index: Column) -> Column:
        # Match length is bounded, so only matches at nearby positions can overlap these.
        window_start = F.greatest(index + 1 - MAX_SIGNATURE_WORDS, F.lit(1))
        nearby_matches = F.slice(
            best_matches, window_start, 2 * MAX_SIGNATURE_WORDS + 1
        )

        def is_suppressed(match: Column) -> Column:
            return (match != best_matches[index]) | F.exists(
                nearby_matches, lambda other: _suppresses(other, match)
            )

        return F.transform(
            matches, lambda match: match.withField("suppressed", is_suppressed(match))
        )

    keyword_indices = F.transform(
        words, lambda word, index: F.when(F.array_contains(found_keywords, word), index)
    )
    starts = F.when(
        F.size(found_keywords) > 0, F.array_compact(keyword_indices)
    ).otherwise(F.array())
    steps = {
        "words": F.regexp_extract_all(
            ascii_lower(text_or_empty()), F.lit(_WORD_PATTERN), 0
        ),
        "present": F.array_intersect(words, keywords),
        "places": F.filter(
            F.transform(starts, find_matches_at), lambda matches: F.size(matches) > 0
        ),
        "best": F.transform(
            match_groups,
            lambda matches: F.aggregate(matches, matches[0], _pick_best_match),
        ),
        "detections": F.flatten(F.transform(match_groups, flag_suppressed)),
    }
    df = docs.select("doc_id", "text")
    for name, step in steps.items():
        df = df.withColumn(name, prevent_recomputation(step))

    retained_matches = F.filter(
        "detections", lambda match: match["base"] | ~match["suppressed"]
    )
    return df.select(
        "doc_id",
        F.size(words).cast("bigint").alias("n_words"),
        "detections",
        F.sort_array(F.array_distinct(retained_matches["label"])).alias("labels"),
        F.coalesce(F.array_max(retained_matches["confidence"]), F.lit(0.0)).alias(
            "score"
        ),
    )


def _rules_by_keyword(
    signatures: Sequence[Signature], phrases: Sequence[Signature]
) -> tuple[Column, Column]:
    """Build two constant columns: an array of keywords and a map from keyword to ordered rules."""
    rules = defaultdict(list)
    for signature in (*signatures, *phrases):
        label, pattern, priority, confidence = signature
        keyword = pattern.replace("(?: ", " ").partition(" ")[0]
        if not keyword or any(
            char.isascii() and not char.isalnum() for char in keyword
        ):
            raise ValueError(
                f"the pattern {pattern!r} does not begin with a plain word"
            )
        rules[keyword].append(
            {
                "label": label,
                "regex": rf"^(?:{pattern})(?= |\z)",
                "priority": priority,
                "confidence": confidence,
                "base": signature in phrases,
            }
        )
    return (
        F.from_json(F.lit(json.dumps(list(rules))), "array<string>"),
        F.from_json(F.lit(json.dumps(rules)), f"map<string, array<{_RULE_SCHEMA}>>"),
    )


def _pick_best_match(earlier: Column, later: Column) -> Column:
    def sort_key(match: Column) -> Column:
        return F.array(match["priority"], match["stop"])

    return F.when(sort_key(later) > sort_key(earlier), later).otherwise(earlier)


def _suppresses(other: Column, match: Column) -> Column:
    overlaps = (other["start"] < match["stop"]) & (match["start"] < other["stop"])
    contains = (other["start"] < match["start"]) & (match["stop"] <= other["stop"])
    return (overlaps & (other["priority"] > match["priority"])) | (
        contains & (other["priority"] == match["priority"])
    )
