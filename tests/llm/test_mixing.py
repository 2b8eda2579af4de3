"""Test source targets against a water-filling reference, and curriculum order against its schedules."""

from __future__ import annotations

import random
from collections import Counter
from itertools import cycle

import pytest

from chartlake.llm import mixing, queries
from tests.llm.support import words_of
from tests.support import MANY_TASKS_CONF, collect_sorted_rows, settings

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
SIZE_SCHEMA = "doc_id bigint, source string, size bigint"
SCHEDULE_SCHEMA = "source string, weights array<double>"


def compute_capped_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, cycle([5, 2, 1])))
    targets = {}
    while True:
        level = (sizes.total() - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source for source in weights if level * weights[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: level * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(plan: list, docs: list[tuple]) -> None:
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len(words_of(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(words_of(text)))
    targets = compute_capped_targets(sizes)
    for row, (doc_id, text, source) in zip(plan, docs, strict=True):
        assert row[:3] == (doc_id, len(words_of(text)), sizes[source])
        assert row.target == pytest.approx(targets[source])
        assert row.taken == row.size * len(row.positions) <= 3 * row.size
        sampled_sizes[source] += row.taken
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in sizes
    )
    positions = sorted(position for row in plan for position in row.positions)
    assert positions == list(range(1, len(positions) + 1))


def test_sample_mix_meets_source_targets(spark, sample_delivery):
    docs = queries.read_table(spark, sample_delivery, "documents")
    plan = sorted(queries.source_mix(spark, sample_delivery).collect())
    assert_meets_targets(plan, collect_sorted_rows(docs, "doc_id", "text", "source"))


def test_redistributes_share_of_capped_sources_regardless_of_partitioning(spark, frame):
    rng = random.Random(1)
    counts = {"B": 3, "a": 300, "": 20, "\uffff": 9, "\N{OTTER}": 40, None: 25, "é": 1}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = [
        (doc_id, "w\t" * rng.randrange(40), source)
        for doc_id, source in enumerate(sources)
    ]
    docs += [(1000, None, "wordless"), (1001, "w " * 5000, "a")]
    plan = sorted(
        queries.build_default_curriculum(frame(SOURCE_DOCUMENT_SCHEMA, docs)).collect()
    )
    assert_meets_targets(plan, docs)
    with settings(spark, MANY_TASKS_CONF):
        assert (
            sorted(
                queries.build_default_curriculum(
                    frame(SOURCE_DOCUMENT_SCHEMA, docs[::-1])
                ).collect()
            )
            == plan
        )


def test_short_documents_fill_budget_when_long_ones_do_not_fit(frame):
    word_counts = {"plenty": [9000] * 4 + [10] * 500, "scarce": [18_000] + [10] * 100}
    rows = [(source, size) for source, sizes in word_counts.items() for size in sizes]
    sizes = frame(SIZE_SCHEMA, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    schedules = frame(SCHEDULE_SCHEMA, [(source, [1, 1]) for source in word_counts])
    plan = mixing.plan_curriculum(sizes, schedules, share=1 / 12).collect()

    doc_counts = Counter(
        (row.source, row.size, len(row.positions)) for row in plan if row.taken
    )
    assert doc_counts == {
        ("plenty", 10, 1): 250,
        ("scarce", 10, 2): 50,
        ("scarce", 10, 3): 50,
    }


def test_source_mix_follows_schedules_throughout_training(frame):
    sources = ["fading", "growing", "unscheduled", "unscheduled"] * 400
    docs = frame(
        SOURCE_DOCUMENT_SCHEMA,
        [(doc_id, "word", source) for doc_id, source in enumerate(sources)],
    )
    schedules = frame(SCHEDULE_SCHEMA, [("fading", [1, 0]), ("growing", [0, 0.5, 1])])
    plan = mixing.plan_curriculum(mixing.document_sizes(docs), schedules)
    ordered_rows = mixing.apply_curriculum(docs, plan).collect()

    quarters = [
        Counter(row.source for row in ordered_rows[n : n + 400])
        for n in range(0, 1600, 400)
    ]
    assert [quarter["growing"] for quarter in quarters] == pytest.approx(
        [50, 150, 250, 350], abs=1
    )
    fading_ids = [row.doc_id for row in ordered_rows if row.source == "fading"]
    assert (
        sorted(fading_ids[:400]) == sorted(fading_ids[400:])
        and fading_ids[:400] != fading_ids[400:]
    )


@pytest.mark.parametrize("schedules", [[[1]], [[1, -1]], [[1, None]], [[1, 1], [2, 2]]])
def test_rejects_invalid_schedules(frame, schedules):
    sizes = frame(SIZE_SCHEMA, [(1, "s", 1)])
    with pytest.raises(ValueError, match="'s' needs one schedule"):
        mixing.plan_curriculum(
            sizes, frame(SCHEDULE_SCHEMA, [("s", weights) for weights in schedules])
        )
