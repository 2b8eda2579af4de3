"""Running Python on Arrow batches in tasks, with a bounded amount of data at hand."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Working arrays take many times the size of their texts, so batches are cut into such slices.
_SLICE_BYTES = 2**21
_ROWS_PER_OUTPUT_BATCH = 1024


def map_texts(
    function: Callable[[pa.Array], pa.Array], kind: str, text: str = "text"
) -> Column:
    """A column of SQL type ``kind`` that ``function`` computes from arrays of whole texts.

    A null text is passed as an empty one, and invalid UTF-8 as U+FFFD.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(function, slice_by_bytes(texts, _SLICE_BYTES))

    return F.arrow_udf(apply, kind)(F.make_valid_utf8(F.coalesce(text, F.lit(""))))


def slice_by_bytes(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """Consecutive parts of an array that hold, beyond their first text, under ``size`` bytes."""
    slice_numbers = np.cumsum(pc.binary_length(texts).to_numpy()) // size
    starts = np.flatnonzero(np.diff(slice_numbers, prepend=-1))
    return (texts[start:stop] for start, stop in pairwise([*starts, len(texts)]))


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, list[np.ndarray]]:
    """The different words between ASCII white space, and each text as indices into them."""
    pieces = pc.ascii_split_whitespace(texts)
    filled = pc.not_equal(pieces.flatten(), "")
    words = pieces.flatten().filter(filled).dictionary_encode()
    owners = pc.list_parent_indices(pieces).filter(filled).to_numpy()
    starts = np.searchsorted(owners, np.arange(1, len(texts)))
    return words.dictionary, np.split(words.indices.to_numpy(), starts)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Like ``np.unique``, which is several times slower on the short arrays of one text."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def as_matrix(blobs: pa.Array, dtype: type) -> np.ndarray:
    """Binary values of equal length as the rows of a matrix."""
    return np.frombuffer(b"".join(blobs.to_pylist()), dtype).reshape(len(blobs), -1)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.RecordBatch], Iterable[tuple]],
    schema: str,
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """The rows that ``function`` makes of each group, which must be of bounded size.

    Unlike ``applyInArrow`` this sends many groups to Python at once, so it suits tiny groups.
    """

    def pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            start = 0
            for key, run in groupby(
                zip(*(batch[key].to_pylist() for key in keys), strict=True)
            ):
                length = sum(1 for _ in run)
                yield key, batch.slice(start, length)
                start += length

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, group in groupby(pieces(batches), itemgetter(0)):
            yield from function(pa.concat_batches([piece for _, piece in group]))

    return map_batches(
        rows.repartition(*keys).sortWithinPartitions(*keys, *order), apply, schema
    )


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Like ``mapInArrow``, for a ``function`` that yields its rows as tuples."""
    columns = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = function(batches)
        while chunk := list(islice(made, _ROWS_PER_OUTPUT_BATCH)):
            yield pa.record_batch(
                [list(values) for values in zip(*chunk, strict=True)], columns
            )

    return rows.mapInArrow(apply, schema)
