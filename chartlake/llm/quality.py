"""Document quality scoring from text features and hierarchical empirical Bayes site priors."""

from __future__ import annotations

from collections.abc import Sequence
from math import log
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.llm.batches import map_texts, dictionary_encode_words
from chartlake.llm.documents import drop_rejected, deduplicate_by_key
from chartlake.llm.linear import TRAINING_ROWS, fit_logistic, sample_training_rows
from chartlake.operators.joins import lookup_join
from chartlake.operators.staging import materialize

_PROSE_MARKS = ".,;:?'\"()-"
_CHARACTER_CLASSES = {
    "capitals": ascii_uppercase,
    "digits": digits,
    "prose_marks": _PROSE_MARKS,
    "symbols": "".join(char for char in punctuation if char not in _PROSE_MARKS),
    "line_breaks": "\n",
}
_BYTE_CLASS_MATRIX = np.array(
    [
        [chr(byte) in chars for chars in _CHARACTER_CLASSES.values()]
        for byte in range(256)
    ],
    float,
)
_WORD_FEATURES = (
    "length",
    "word_length",
    "one_letter",
    "stutter",
    "variety",
    "top_word",
)
FEATURES = (*_CHARACTER_CLASSES, *_WORD_FEATURES)

# Prior strength is a document pseudo-count from 1 up to this cap, used when sites do not differ.
_MAX_PRIOR_STRENGTH = 1e6


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """Return the ``quality_score``, its components and a ``kept`` flag for each ``doc_id``.

    A logistic regression on language-agnostic text statistics is fitted on at most
    ``training_rows`` documents whose ``quality`` is 0 or 1 in ``labels``. Its ``text_score``, or
    the label if present, is aggregated by ``host`` and by ``path`` within each host. Host rates are
    shrunk toward the corpus rate and path rates toward their host rate, with the shrinkage
    estimated from the between-site variance. ``host_rate`` and ``path_rate`` are leave-one-out
    estimates. The score is the posterior of the ``path_rate`` prior given the text's likelihood
    ratio.

    A null host or path is treated as a regular grouping key. Texts without words score 0 and are
    excluded from the rates. If there are no labels, all other texts score 0.5. Rows with a null id
    are excluded, and duplicate ids resolve to the maximum text or label.
    """
    site_docs = docs.select("doc_id", "text", host.alias("host"), path.alias("path"))
    featurized = deduplicate_by_key(site_docs).withColumn(
        "features", map_texts(_extract_features, "array<float>")
    )
    doc_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("quality").alias("label"))
    )
    df = materialize(featurized.drop("text").join(doc_labels, "doc_id", "left"))

    log_likelihood_ratio, base_log_odds = _fit_text_model(df, training_rows)
    df = df.withColumn("evidence", log_likelihood_ratio).drop("features")
    df = df.withColumn("text_score", _sigmoid(F.col("evidence") + base_log_odds))
    df = df.withColumn(
        "good", F.expr("if(evidence IS NULL, NULL, nvl(label, text_score))")
    )

    with_rates = _with_site_rates(df)
    prior_log_odds = F.log("path_rate") - F.log(1 - F.col("path_rate"))
    return with_rates.select(
        "doc_id",
        _sigmoid(F.col("evidence") + prior_log_odds).alias("quality_score"),
        (F.col("quality_score") >= threshold).alias("kept"),
        *("text_score", "host", "host_rate", "path", "path_rate"),
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, **options: Column | float
) -> DataFrame:
    """Return the documents kept by ``score_quality``, one per id, plus rows with a null id."""
    return drop_rejected(docs, score_quality(docs, labels, **options))


def _extract_features(texts: pa.Array) -> pa.Array:
    """Return the ``FEATURES`` vector of each text, or null if it has no words."""
    vocabulary, sequences = dictionary_encode_words(texts)
    word_lengths = pc.utf8_length(vocabulary).to_numpy()

    def featurize(text: bytes, word_ids: np.ndarray) -> list[float]:
        byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        lengths = word_lengths[word_ids]
        word_counts = np.unique(word_ids, return_counts=True)[1]
        return [
            *byte_counts @ _BYTE_CLASS_MATRIX / len(text),
            log(len(word_ids)),
            log(lengths.sum() / len(word_ids)),
            np.count_nonzero(lengths == 1) / len(word_ids),
            np.count_nonzero(word_ids[1:] == word_ids[:-1]) / len(word_ids),
            len(word_counts) / len(word_ids),
            (word_counts.max() - 1) / len(word_ids),
        ]

    pairs = zip(texts.cast(pa.large_binary()).to_pylist(), sequences, strict=True)
    features = [
        featurize(text, word_ids) if len(word_ids) else None for text, word_ids in pairs
    ]
    return pa.array(features, pa.list_(pa.float32()))


def _fit_text_model(df: DataFrame, training_rows: int) -> tuple[Column, float]:
    """Fit the model and return its log-likelihood ratio column and the training label log-odds."""
    labelled = df.select("doc_id", "features", "label").dropna()
    sample = sample_training_rows(labelled, training_rows).collect()
    if not sample:
        return F.when(F.col("features").isNotNull(), 0.0), 0.0
    features = np.array([row.features for row in sample])
    labels = np.array([row.label for row in sample])
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.01
    model = fit_logistic((features - mean) / scale, labels, np.ones(len(labels)))

    base_log_odds = log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    weights = model.weights / scale
    terms = (
        F.col("features")[index] * float(weight) for index, weight in enumerate(weights)
    )
    return (
        sum(terms, float(model.intercept - weights @ mean - base_log_odds)),
        base_log_odds,
    )


def _with_site_rates(df: DataFrame) -> DataFrame:
    """Add the leave-one-out posterior means of ``good`` for each row's host and path."""
    paths = materialize(
        df.groupBy("host", "path").agg(
            F.count("good").alias("n"), F.sum("good").alias("sum")
        )
    ).filter("n > 0")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("sum").alias("sum"))
    doc_count, good_sum = paths.agg(F.sum("n"), F.sum("sum")).first()
    corpus_rate = ((good_sum or 0) + 1) / ((doc_count or 0) + 2)
    host_strength = _estimate_prior_strength(hosts, [])
    path_strength = _estimate_prior_strength(paths, ["host"])

    df = lookup_join(
        df, hosts.toDF("host", "host_n", "host_sum"), "host", "left", match_nulls=True
    )
    paths = paths.toDF("host", "path", "path_n", "path_sum")
    df = lookup_join(df, paths, ["host", "path"], "left", match_nulls=True)

    def shrink_rate(level: str, parent_rate: Column, strength: float) -> Column:
        other_count = F.expr(f"nvl({level}_n, 0) - nvl2(good, 1, 0)")
        other_sum = F.expr(f"nvl({level}_sum, 0) - nvl(good, 0)")
        rate = (other_sum + strength * parent_rate) / (other_count + strength)
        return F.least(F.greatest(rate, F.lit(1e-9)), F.lit(1 - 1e-9))

    df = df.withColumn(
        "host_rate", shrink_rate("host", F.lit(corpus_rate), host_strength)
    )
    return df.withColumn(
        "path_rate", shrink_rate("path", F.col("host_rate"), path_strength)
    )


def _estimate_prior_strength(
    site_stats: DataFrame, parent_keys: Sequence[str]
) -> float:
    """Estimate the prior's document pseudo-count by the beta-binomial method of moments.

    Site rates vary around their parent's rate due to sampling noise. Any excess variance is
    attributed to real differences between sites, so more overdispersion means a weaker prior.
    """
    parent_stats = site_stats.groupBy(*parent_keys).agg(
        F.expr("sum(sum) / sum(n) AS rate"),
        F.expr("sum(sum * sum / n) - pow(sum(sum), 2) / sum(n) AS scatter"),
        F.expr("count(*) - 1 AS by_chance"),
        F.expr("sum(n) - sum(pow(n, 2)) / sum(n) AS at_most"),
    )
    excess_variance, max_excess_variance = parent_stats.selectExpr(
        "sum(scatter - rate * (1 - rate) * by_chance)",
        "sum(rate * (1 - rate) * (at_most - by_chance))",
    ).first()
    if (
        not max_excess_variance
        or excess_variance <= max_excess_variance / _MAX_PRIOR_STRENGTH
    ):
        return _MAX_PRIOR_STRENGTH
    return max(max_excess_variance / excess_variance - 1, 1.0)


def _sigmoid(log_odds: Column) -> Column:
    """Apply the logistic function, returning 0 for null log-odds (texts without words)."""
    return F.coalesce((1 + F.tanh(log_odds / 2)) / 2, F.lit(0.0))
