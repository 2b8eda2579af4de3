"""SentencePiece encoding and decoding. Neither operation requires a shuffle."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm.batches import map_texts
from chartlake.llm.unigram import UnigramModel, parse_model

DEFAULT_MODEL = "piece_bpe_32k.model"

_ENCODED_SCHEMA = (
    "struct<token_ids: array<int>, n_byte_tokens: bigint, round_trip: boolean>"
)


def load_model(path: str | None = None) -> UnigramModel:
    """Load a local ``.model`` file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    Executors do not need access to the file.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "give the path of a SentencePiece model, or set TOKENIZER_DIR"
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return parse_model(Path(path).read_bytes())


def encode(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Tokenize texts, adding ``token_ids``, ``n_tokens``, ``n_byte_tokens`` and ``round_trip``.

    Out-of-vocabulary characters fall back to byte tokens. ``round_trip`` is true if the ids decode
    to exactly the original text.

    Null and empty texts have no tokens, and long texts are not truncated. All rows are preserved,
    including those with null or duplicate ids. Existing columns with these names are overwritten.
    """
    is_byte = np.isin(np.arange(len(model.surfaces)), model.byte_ids)

    def encode_texts(texts: pa.Array) -> pa.Array:
        sequences = model.encode(texts)
        byte_tokens = np.flatnonzero(is_byte.take(sequences.values.to_numpy()))
        columns = {
            "token_ids": sequences,
            "n_byte_tokens": np.diff(
                np.searchsorted(byte_tokens, sequences.offsets.to_numpy())
            ),
            "round_trip": pc.equal(model.decode(sequences), texts),
        }
        return pa.StructArray.from_arrays(columns.values(), columns.keys())

    encoded = map_texts(encode_texts, _ENCODED_SCHEMA)
    return docs.withColumns(
        {
            "token_ids": encoded["token_ids"],
            "n_tokens": F.size(encoded["token_ids"]).cast("bigint"),
            "n_byte_tokens": encoded["n_byte_tokens"],
            "round_trip": encoded["round_trip"],
        }
    )


def decode(df: DataFrame, model: UnigramModel) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, overwriting it if it exists.

    The text is null if the array is null or contains a null or out-of-vocabulary id.
    """

    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(model.decode, batches)

    token_ids = F.col("token_ids")
    is_valid = F.forall(
        token_ids, lambda token_id: token_id.between(0, len(model.surfaces) - 1)
    )
    text = F.arrow_udf(decode_ids, "string")(
        F.when(is_valid, token_ids).otherwise(F.array())
    )
    return df.withColumn("text", F.when(is_valid, text))
