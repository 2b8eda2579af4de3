"""Multi-label toxicity scoring with a classifier chain (Read et al., 2011)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.llm.batches import map_texts, dictionary_encode_words, sorted_unique
from chartlake.llm.documents import deduplicate_by_key, text_or_empty
from chartlake.llm.linear import (
    TRAINING_ROWS,
    LinearModel,
    fit_logistic,
    probability,
    sample_training_rows,
)
from chartlake.llm.sparse_rows import SparseRows, as_sparse_rows
from chartlake.operators.staging import materialize

# Keywords and phrases used to categorize texts that an annotator has already labelled as toxic.
CATEGORY_KEYWORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "worthless",
    ),
    "threat": (
        *("destroy", "hurt", "kill", "murder", "punch", "shoot", "stab"),
        # "die" on its own or after "will" would also match the German article.
        *(
            "and die",
            "go die",
            "gonna die",
            "just die",
            "must die",
            "should die",
            "to die",
        ),
        *("you die", "you will die", "you'll die"),
    ),
}

# Word prefixes of these lengths are used as terms alongside whole words, to cover inflected forms.
_STEM_LENGTHS = range(4, 9)

# Minimum G-test statistic for a term to be associated with a category (p = 0.001).
_MIN_CHI_SQUARED = 10.83

# One matching word yields _TERM_VALUE in a text with far fewer than _SHORT_TEXT distinct words.
_TERM_VALUE, _SHORT_TEXT = 5.0, 50

# Longer texts are also scored in sliding windows of this many words, with 50% overlap.
_WINDOW_WORDS = 512

_PUNCTUATION_AS_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)
_TYPOGRAPHIC_MARKS = "“”„‘’«»¿¡…–—"


class ClassifierChain(NamedTuple):
    """One linear model per category, using ``terms`` and earlier models' probabilities as features.

    Each model gives zero weight to terms that were selected only for other categories.
    """

    categories: Sequence[str]
    terms: Sequence[str]
    links: Sequence[LinearModel]

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Predict probabilities for each row of term ``features``, one column per category."""
        for model in self.links:
            features = features.with_column(probability(model.log_odds(features)))
        return np.column_stack(features.dense)


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    columns: Sequence[str],
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """Sample at most ``training_rows`` documents with their ``text`` and label ``columns``.

    Labels other than 0 and 1 are ignored. Duplicate ids resolve to the maximum text or label.
    """
    valid_labels = labels.filter(
        " AND ".join(f"`{column}` IN (0, 1)" for column in columns)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        *(F.max(column).alias(column) for column in columns)
    )
    sample = sample_training_rows(
        doc_labels.join(docs, "doc_id", "left_semi"), training_rows
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return deduplicate_by_key(materialize(examples))


def with_categories(
    examples: DataFrame,
    category_keywords: Mapping[str, Sequence[str]] = CATEGORY_KEYWORDS,
) -> DataFrame:
    """Add a label per category: the ``toxic`` label if any of its keywords match, otherwise 0."""

    def normalize(text: Column) -> Column:
        return F.concat(
            F.lit(" "), F.regexp_replace(F.lower(text), r"\P{L}+", " "), F.lit(" ")
        )

    def contains_any(keywords: Sequence[str]) -> Column:
        phrases = F.array(*(normalize(F.lit(keyword)) for keyword in keywords))
        # Bind the text to a lambda variable so it is normalized once rather than per keyword.
        return F.exists(
            F.array(normalize(text_or_empty())), lambda t: F.exists(phrases, t.contains)
        )

    matches = {
        name: contains_any(keywords) for name, keywords in category_keywords.items()
    }
    return examples.withColumns(
        {
            name: F.when(is_match, F.col("toxic")).otherwise(0)
            for name, is_match in matches.items()
        }
    )


def train_chain(
    examples: DataFrame, categories: Sequence[str], *, n_folds: int = 5
) -> ClassifierChain:
    """Fit a chain on the ``categories`` label columns of ``sample_labelled_examples``, in order.

    Term counts are aggregated in Spark. Each model is fitted on every term significantly
    associated with its category, with no cap on the number of terms.
    """
    terms, term_mask = _select_significant_terms(examples, categories)
    schema = "struct<columns: array<int>, values: array<float>>"
    table = (
        examples.select(
            map_texts(partial(_extract_feature_lists, terms), schema).alias("features"),
            F.array(*categories).alias("labels"),
            F.pmod(F.hash("doc_id"), F.lit(n_folds)).alias("fold"),
        )
        .groupBy("features.columns", "features.values", "labels", "fold")
        .count()
        .toArrow()
    )
    features = SparseRows(
        np.append(0, pc.list_value_length(table["columns"]).to_numpy().cumsum()),
        pc.list_flatten(table["columns"]).to_numpy(),
        pc.list_flatten(table["values"]).to_numpy(),
        len(terms),
    )
    labels = _lists_to_matrix(table["labels"], len(categories))
    models = fit_chain_models(
        features, labels, table["count"].to_numpy(), table["fold"].to_numpy(), term_mask
    )
    return ClassifierChain(tuple(categories), terms, models)


def fit_chain_models(
    features: np.ndarray | SparseRows,
    labels: np.ndarray,
    counts: np.ndarray,
    folds: np.ndarray,
    chosen: np.ndarray | None = None,
) -> list[LinearModel]:
    """Fit one model per column of ``labels``, using that column of ``chosen`` as a feature mask.

    Later models are trained on the out-of-fold probabilities of earlier ones, so their weights
    reflect how reliable those probabilities are on unseen texts.
    """
    features, models = as_sparse_rows(features), []
    for index, target in enumerate(labels.T):
        selected = features if chosen is None else features.only(chosen[:, index])
        models.append(fit_logistic(selected, target, counts))
        if len(models) < labels.shape[1]:
            features = features.with_column(
                _predict_out_of_fold(selected, target, counts, folds, models[-1])
            )
    return models


def score_toxicity(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Return each row's ``doc_id`` and a ``<category>_score`` probability per category.

    A category's score is the maximum over the full text and its overlapping windows, so a toxic
    passage is not diluted in a long text. Scoring takes a single pass with no shuffle.

    Null and empty texts score the same as any text with none of the chain's terms. A chain fitted
    on no examples predicts 0.5. All rows are scored, including those with null or duplicate ids.
    """
    score_columns = [f"{category}_score" for category in chain.categories]

    def score_batch(texts: pa.Array) -> pa.Array:
        terms, term_ids_by_word, sequences = _dictionary_encode_terms(texts)
        passages_by_text = [
            [word_ids, *_sliding_windows(word_ids)] for word_ids in sequences
        ]
        passages = [
            passage for text_passages in passages_by_text for passage in text_passages
        ]
        scores = chain.probabilities(
            _extract_features(chain.terms, terms, term_ids_by_word, passages)
        )
        max_scores = np.maximum.reduceat(
            scores, np.cumsum([0, *map(len, passages_by_text[:-1])])
        ).T
        return pa.StructArray.from_arrays(
            list(map(pa.array, max_scores)), score_columns
        )

    schema = f"struct<{', '.join(f'`{name}`: double' for name in score_columns)}>"
    return docs.select("doc_id", map_texts(score_batch, schema).alias("all")).select(
        "doc_id", "all.*"
    )


def _predict_out_of_fold(
    features: SparseRows,
    target: np.ndarray,
    counts: np.ndarray,
    folds: np.ndarray,
    initial_model: LinearModel,
) -> np.ndarray:
    """Return each row's out-of-fold probability, fitting the per-fold models in parallel."""

    def predict_fold(fold: int) -> np.ndarray:
        model = fit_logistic(features, target, counts * (folds != fold), initial_model)
        return probability(model.log_odds(features)) * (folds == fold)

    with ThreadPoolExecutor() as pool:
        return sum(pool.map(predict_fold, np.unique(folds)), np.zeros(len(target)))


def _select_significant_terms(
    examples: DataFrame, categories: Sequence[str]
) -> tuple[list[str], np.ndarray]:
    """Return the terms positively associated with any category and a term-by-category mask."""
    base_rates = examples.agg(*map(F.avg, categories)).first()

    def is_associated(category: str, base_rate: float | None) -> Column:
        if base_rate in (None, 0, 1):
            return F.lit(False)
        n_docs, n_positive = F.count("*"), F.sum(category)
        cells = [
            (n_positive, n_docs * base_rate),
            (n_docs - n_positive, n_docs * (1 - base_rate)),
        ]
        g_stat = 2 * sum(
            F.coalesce(observed * F.log(observed / expected), F.lit(0))
            for observed, expected in cells
        )
        return (n_positive > n_docs * base_rate) & (g_stat >= _MIN_CHI_SQUARED)

    doc_terms = examples.select(
        F.explode(map_texts(_extract_term_lists, "array<string>")), *categories
    )
    significant = (
        doc_terms.groupBy("col")
        .agg(F.array(*map(is_associated, categories, base_rates)).alias("chosen"))
        .filter(F.array_contains("chosen", True))
        .toArrow()
        .sort_by("col")
    )
    return significant["col"].to_pylist(), _lists_to_matrix(
        significant["chosen"], len(categories)
    )


def _lists_to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)


def _dictionary_encode_terms(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, list[np.ndarray]]:
    """Return the term dictionary, term ids per word (padded with -1) and word ids per text."""
    lowered = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    normalized = pa.array(
        [text.translate(_PUNCTUATION_AS_SPACE) for text in lowered], pa.string()
    )
    vocabulary, sequences = dictionary_encode_words(normalized)
    vocabulary = pc.utf8_trim(vocabulary, _TYPOGRAPHIC_MARKS)
    lengths = pc.utf8_length(vocabulary)
    forms = [pc.binary_join_element_wise(vocabulary, "", " ")]
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(vocabulary, 0, length)
        forms.append(pc.if_else(pc.greater_equal(lengths, length), stems, None))
    terms = pa.concat_arrays(forms).dictionary_encode()
    term_ids_by_word = terms.indices.fill_null(-1).to_numpy().reshape(len(forms), -1).T
    return terms.dictionary, term_ids_by_word, sequences


def _sliding_windows(word_ids: np.ndarray) -> list[np.ndarray]:
    """Return full-size overlapping windows covering the text, or none if it fits in one window."""
    last_start = len(word_ids) - _WINDOW_WORDS
    starts = (
        [*range(0, last_start, _WINDOW_WORDS // 2), last_start]
        if last_start > 0
        else []
    )
    return [word_ids[start : start + _WINDOW_WORDS] for start in starts]


def _extract_term_lists(texts: pa.Array) -> pa.Array:
    terms, term_ids_by_word, sequences = _dictionary_encode_terms(texts)
    padded = (
        sorted_unique(term_ids_by_word[sorted_unique(word_ids)].ravel())
        for word_ids in sequences
    )
    indices = pa.array(
        [term_ids[term_ids >= 0] for term_ids in padded], pa.list_(pa.int32())
    )
    return pa.ListArray.from_arrays(indices.offsets, terms.take(indices.values))


def _extract_features(
    chosen: Sequence[str],
    terms: pa.Array,
    term_ids_by_word: np.ndarray,
    texts: Sequence[np.ndarray],
) -> SparseRows:
    """Count each text's distinct words per term, with sqrt scaling and length normalization."""
    word_sets = [sorted_unique(word_ids) for word_ids in texts]
    columns = pc.index_in(terms, pa.array(chosen, pa.string())).fill_null(-1).to_numpy()
    columns_by_word = np.append(columns, -1)[term_ids_by_word]
    sizes = np.array([len(word_ids) for word_ids in word_sets])
    column_ids = columns_by_word[np.concatenate(word_sets)]
    row_starts = np.repeat(np.arange(len(sizes)) * len(chosen), sizes)
    flat_indices, counts = np.unique(
        (row_starts[:, None] + column_ids)[column_ids >= 0], return_counts=True
    )
    rows, columns = np.divmod(flat_indices, len(chosen))
    values = _TERM_VALUE * np.sqrt(counts) / ((1 + sizes / _SHORT_TEXT) ** 0.25)[rows]
    offsets = np.searchsorted(rows, np.arange(len(sizes) + 1))
    return SparseRows(
        offsets, columns.astype(np.int32), values.astype(np.float32), len(chosen)
    )


def _extract_feature_lists(chosen: Sequence[str], texts: pa.Array) -> pa.Array:
    features = _extract_features(chosen, *_dictionary_encode_terms(texts))
    offsets = pa.array(features.offsets, pa.int32())
    lists = [
        pa.ListArray.from_arrays(offsets, array)
        for array in (features.columns, features.values)
    ]
    return pa.StructArray.from_arrays(lists, ["columns", "values"])
