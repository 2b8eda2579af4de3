"""Helpers for small test corpora. All texts, addresses and conversations are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Mapping
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa

from chartlake.llm import queries

DOCUMENT_SCHEMA = "doc_id bigint, text string"

_LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random text containing ``num_words`` synthetic words."""
    syllables = [
        "ka",
        "lo",
        "mi",
        "ne",
        "ru",
        "sta",
        "ven",
        "or",
        "é",
        "und",
        "ti",
        "pa",
        "bre",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(
        word + rng.choice([""] * 8 + [",", "."]) for word in words
    ).capitalize()


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new ones."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def words_of(text: str | None, word: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Tokenize text with the ``word`` regex, lowercasing ASCII letters only."""
    return re.findall(word, (text or "").translate(_LOWER_CASE))


def expected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> Mapping[int, int]:
    """Map each id to the smallest id in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def run_reference_sql(corpus: str, query_name: str, table: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB against its single input table."""
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{corpus}/{table}.parquet'")
        return connection.sql(queries.get_reference_sql(query_name)).to_arrow_table()
