"""Test tokenization against exhaustive search and SentencePiece, and check that round trips are lossless."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from chartlake.llm import queries, tokenization
from chartlake.llm.double_array import DoubleArray
from chartlake.llm.unigram import UnigramModel, parse_model
from tests.llm.support import DOCUMENT_SCHEMA, generate_text
from tests.support import get_final_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def model() -> UnigramModel:
    return tokenization.load_model()


def encode_text(model: UnigramModel, text: str) -> list[int]:
    return model.encode(pa.array([text]))[0].as_py()


@given(st.lists(st.binary(min_size=1, max_size=4), unique=True), st.binary(max_size=9))
def test_double_array_trie_matches_brute_force_search(keys, separator):
    data = separator.join(keys)
    trie = DoubleArray.of({key: value for value, key in enumerate(keys)})
    matches = trie.occurrences(
        np.frombuffer(data, np.uint8), np.arange(len(data) + 1) == len(data)
    )
    assert sorted(zip(*matches, strict=True)) == [
        (end, value)
        for end in range(len(data) + 1)
        for value, key in enumerate(keys)
        if data.endswith(key, 0, end)
    ]


@given(
    st.dictionaries(st.text("aé ", min_size=2, max_size=4), st.integers(-9, -1)),
    st.text("aé ", max_size=10),
)
def test_encode_finds_highest_scoring_segmentation(multi_char_scores, text):
    piece_scores = dict.fromkeys("aé ", -5) | multi_char_scores
    surfaces = [bytes([byte]) for byte in range(256)] + [
        piece.encode() for piece in piece_scores
    ]
    tiny_model = UnigramModel(
        surfaces, dict(enumerate(piece_scores.values(), 256)), list(range(256)), b""
    )

    def compute_best_score(suffix: str) -> int:
        scores = (
            piece_scores[p] + compute_best_score(suffix[len(p) :])
            for p in piece_scores
            if suffix.startswith(p)
        )
        return max(scores, default=0)

    assert sum(
        tiny_model.scores[token_id] for token_id in encode_text(tiny_model, text)
    ) == compute_best_score(text)
    assert tiny_model.decode(tiny_model.encode(pa.array([text]))).to_pylist() == [text]


def test_token_ids_match_sentencepiece_given_same_scores(model):
    path = Path(os.environ["TOKENIZER_DIR"], tokenization.DEFAULT_MODEL)
    proto = ModelProto.FromString(path.read_bytes())
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece, score in zip(proto.pieces, model.scores, strict=True):
        # SentencePiece sums scores in single precision; multiples of 1/64 keep those sums exact.
        piece.score = round(score * 64) / 64 if piece.type == piece.NORMAL else 0
    parsed_model = parse_model(proto.SerializeToString())
    reference_model = SentencePieceProcessor(model_proto=proto.SerializeToString())
    texts = ["Hello,  world!\n\tIndented   ", " naïve 漢字 \N{OTTER} <s> <0x41>", ""]
    for text in [
        *texts,
        *(generate_text(random.Random(seed), 200) for seed in range(20)),
    ]:
        assert encode_text(parsed_model, text) == reference_model.encode(text)
        assert reference_model.decode(encode_text(model, text)) == text


@given(st.lists(st.text() | st.text(" ▁a\n\0")))
def test_arbitrary_texts_round_trip(model, texts):
    assert model.decode(model.encode(pa.array(texts, pa.string()))).to_pylist() == texts


def test_edge_case_texts_round_trip_in_spark(frame, model):
    texts = [
        None,
        "",
        " ",
        "▁x",
        "\N{OTTER}",
        "a" * 100_000,
        generate_text(random.Random(1), 400_000),
    ]
    encoded = tokenization.encode(frame(DOCUMENT_SCHEMA, enumerate(texts)), model)
    decoded = tokenization.decode(encoded, model).toArrow()
    assert collect_sorted_rows(decoded, "doc_id", "text") == [
        (doc_id, t or "") for doc_id, t in enumerate(texts)
    ]
    counts = collect_sorted_rows(decoded, "doc_id", "n_tokens", "n_byte_tokens")
    assert counts[:5] == [(0, 0, 0), (1, 0, 0), (2, 1, 0), (3, 5, 3), (4, 5, 4)]


def test_invalid_token_ids_decode_to_null_or_replacement_character(frame, model):
    truncated_utf8_ids = [1, model.byte_ids[0xE2], 2]
    df = frame(
        "n int, token_ids array<int>",
        enumerate([None, [None], [-1], [10**6], truncated_utf8_ids]),
    )
    texts = [
        text
        for _, text in collect_sorted_rows(tokenization.decode(df, model), "n", "text")
    ]
    assert texts == [None, None, None, None, "\N{REPLACEMENT CHARACTER}"]


def test_every_document_is_encoded_once_without_a_shuffle(spark, sample_delivery):
    tokens = queries.document_tokens(spark, sample_delivery)
    plan = get_final_plan(tokens)
    assert (
        plan.count("ArrowEvalPython") == plan.count("apply(") == 1
        and "Exchange" not in plan
    )
    documents = queries.read_table(spark, sample_delivery, "documents")
    assert collect_sorted_rows(
        tokens.filter("round_trip"), "doc_id"
    ) == collect_sorted_rows(documents, "doc_id")
