"""Tests for the toxicity and quality models on held-out labels. Toxic and garbled texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartlake.llm import queries, toxicity
from chartlake.llm.linear import fit_logistic, probability
from chartlake.llm.quality import score_quality
from tests.llm.support import DOCUMENT_SCHEMA, generate_text
from tests.support import collect_sorted_rows

SITE_DOCUMENT_SCHEMA = "doc_id bigint, text string, site string, section string"


@pytest.mark.parametrize(
    ("query", "verdict", "label", "least_accuracy"),
    [
        (queries.toxicity_scores, "toxic", "toxic", 0.93),
        (queries.quality_scores, "kept", "quality", 0.95),
    ],
)
def test_meets_minimum_accuracy_on_held_out_labels(
    spark, sample_delivery, corpus, query, verdict, label, least_accuracy
):
    docs, labels = (
        queries.read_table(spark, sample_delivery, t) for t in ("documents", "labels")
    )
    corpus_dir = corpus(documents=docs, labels=labels.filter("doc_id % 3 > 0"))
    predicted = dict(collect_sorted_rows(query(spark, corpus_dir), "doc_id", verdict))
    held_out = collect_sorted_rows(labels.filter("doc_id % 3 = 0"), "doc_id", label)
    assert len(predicted) == docs.count()
    assert (
        np.mean([predicted[doc_id] == true_label for doc_id, true_label in held_out])
        >= least_accuracy
    )


def test_classifier_chain_distinguishes_categories_at_end_of_long_text(frame):
    rng = random.Random(1)
    suffixes = ["", "", "you IDIOT!", "I will hurt you"]
    texts = [
        f"{generate_text(rng, 60)} {suffixes[doc_id % 4]}" for doc_id in range(400)
    ]
    labels = frame(
        "doc_id bigint, toxic int", [(doc_id, doc_id % 4 // 2) for doc_id in range(400)]
    )
    examples = toxicity.sample_labelled_examples(
        frame(DOCUMENT_SCHEMA, enumerate(texts)), labels, ["toxic"], training_rows=300
    )
    assert examples.count() == 300
    chain = toxicity.train_chain(
        toxicity.with_categories(examples), ["insult", "threat", "toxic"]
    )

    unseen = [
        f"{generate_text(rng, 50) * 5000} {suffix}"
        for suffix in ["", "«You» “idiot”", suffixes[3]]
    ]
    scores = toxicity.score_toxicity(
        frame(DOCUMENT_SCHEMA, enumerate([None, "", *unseen])), chain
    )
    predicted = [
        [round(score) for score in row[1:]] for row in collect_sorted_rows(scores)
    ]
    assert predicted == [[0, 0, 0], [0, 0, 0], [0, 0, 0], [1, 0, 1], [0, 1, 1]]


def test_terms_are_selected_independently_per_category(frame):
    spam_text = " ".join(f"w{n}" for n in range(700))
    rows = [(spam_text, 1, 0)] * 60 + [("bobo", 0, 1)] * 10 + [("hola", 0, 0)] * 130
    examples = frame(
        f"{DOCUMENT_SCHEMA}, spam int, toxic int",
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
    )
    chain = toxicity.train_chain(examples, ["spam", "toxic"])
    scores = toxicity.score_toxicity(
        frame(DOCUMENT_SCHEMA, enumerate(["hola", "bobo", spam_text])), chain
    )
    predicted = [
        [round(score) for score in row[1:]] for row in collect_sorted_rows(scores)
    ]
    assert predicted == [[0, 0], [0, 1], [1, 0]]

    spam_terms, toxic_terms = (
        {t for t, w in zip(chain.terms, model.weights) if w} for model in chain.links
    )
    assert spam_terms >= {f"{word} " for word in spam_text.split()}
    assert toxic_terms == {"bobo", "bobo "}


def test_detects_toxic_passage_at_any_position_in_long_text(frame):
    rng = random.Random(5)
    rows = [
        (
            doc_id,
            generate_text(rng, 200) + " idiot" * (doc_id % 4 // 3),
            doc_id % 4 // 3,
        )
        for doc_id in range(400)
    ]
    chain = toxicity.train_chain(
        frame(f"{DOCUMENT_SCHEMA}, toxic int", rows), ["toxic"]
    )

    filler = [f"w{n}" for n in range(20_000)]
    positions = [0, 511, 512, 9_999, len(filler)]
    texts = [
        filler,
        *([*filler[:position], "idiot", *filler[position:]] for position in positions),
    ]
    scores = toxicity.score_toxicity(
        frame(DOCUMENT_SCHEMA, enumerate(map(" ".join, texts))), chain
    )
    assert [score > 0.5 for _, score in collect_sorted_rows(scores)] == [False] + [
        True
    ] * len(positions)


def test_german_article_die_is_not_labelled_as_threat(frame):
    expected = {
        "Die Frau will die Zeitung, du Trottel": 0,
        "Hugo, die Nervensäge": 0,
        "no skill at all": 0,
        "Go DIE!": 1,
        "you’ll\ndie": 1,
        "kill": 1,
    }
    examples = frame(DOCUMENT_SCHEMA, enumerate(expected)).withColumn("toxic", F.lit(1))
    actual = collect_sorted_rows(toxicity.with_categories(examples), "text", "threat")
    assert dict(actual) == expected


def test_chained_model_uses_earlier_prediction_only_if_it_generalises():
    rng, n_rows = np.random.default_rng(2), 200
    labels = np.tile(rng.permutation(n_rows) % 2, (2, 1)).T
    folds = np.argsort(np.argsort(labels[:, 0], kind="stable")) % 5

    def fit_chained_weight(features: np.ndarray) -> float:
        return toxicity.fit_chain_models(features, labels, np.ones(n_rows), folds)[
            1
        ].weights[-1]

    row_id_features = 5 * np.eye(n_rows)
    assert abs(fit_chained_weight(row_id_features)) < 0.1
    assert fit_chained_weight(labels[:, :1] * 0.5) > 2


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(3)
    features = rng.normal(size=(20_000, 2))
    labels = rng.random(len(features)) < probability(features @ [2, -1] + 0.5)
    weights, intercept = fit_logistic(features, labels, np.ones(len(labels)))
    assert [*weights, intercept] == pytest.approx([2, -1, 0.5], abs=0.1)


def test_uninformative_texts_fall_back_to_smoothed_site_prior(frame):
    labels_by_site = {
        ("good", "news"): [1] * 57 + [0] * 3,
        ("good", "forum"): [0] * 19 + [1],
        ("good", "new"): [],
        ("bad", "news"): [0] * 57 + [1] * 3,
        ("fine", None): [1] * 80,
        ("sparse", None): [0],
        (None, None): [],
    }
    labelled = [
        (site, label) for site, labels in labels_by_site.items() for label in labels
    ]
    sites = [*(site for site, _ in labelled), *labels_by_site]
    docs = frame(
        SITE_DOCUMENT_SCHEMA,
        [(doc_id, "All alike.", *site) for doc_id, site in enumerate(sites)],
    )
    labels = frame(
        "doc_id bigint, quality int",
        [(doc_id, row[1]) for doc_id, row in enumerate(labelled)],
    )
    scored = score_quality(docs, labels, host=F.col("site"), path=F.col("section"))
    unlabelled = scored.filter(F.col("doc_id") >= len(labelled)).collect()
    scores = {(row.host, row.path): row.quality_score for row in unlabelled}

    assert scores["good", "news"] > 0.9 and scores["good", "forum"] < 0.2
    assert scores["good", "new"] == pytest.approx(58 / 80, abs=0.02)
    assert scores[None, None] == pytest.approx(141 / 221, abs=0.01)
    assert scores["bad", "news"] < 0.1 < scores["sparse", None] < scores[None, None]


def test_site_rates_shrink_to_corpus_rate_when_differences_are_noise(frame):
    rng = random.Random(4)
    texts = [
        generate_text(rng, 80) if doc_id % 5 else "BUY!! NOW!! " * 40
        for doc_id in range(200)
    ]
    docs = frame(
        SITE_DOCUMENT_SCHEMA,
        [(doc_id, text, f"s{doc_id % 37}", None) for doc_id, text in enumerate(texts)],
    )
    labels = frame(
        "doc_id bigint, quality int",
        [(doc_id, min(doc_id % 5, 1)) for doc_id in range(100)],
    )
    scored = score_quality(
        docs, labels, host=F.col("site"), path=F.col("section")
    ).toArrow()
    assert collect_sorted_rows(scored, "doc_id", "kept") == [
        (doc_id, doc_id % 5 > 0) for doc_id in range(200)
    ]
    assert scored["path_rate"].to_numpy() == pytest.approx(0.8, abs=0.01)
