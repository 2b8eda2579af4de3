"""From raw documents to training tokens: filter, deduplicate twice, mix and encode.

Each stage takes the session, the previous stage's output and the corpus directory. All but the last
preserve the input columns. Rows with a null ``doc_id`` pass through the filters and are dropped
during mixing. For duplicate ids, the first stage keeps the row whose text sorts last. Empty input
produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from chartlake.llm import queries
from chartlake.llm.exact_dedup import drop_exact_duplicates
from chartlake.llm.mixing import apply_curriculum
from chartlake.llm.near_dedup import drop_near_duplicates
from chartlake.llm.quality import drop_low_quality
from chartlake.operators.staging import delete_materialized, materialize
from chartlake.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """Drop documents that are more likely low quality than not, or that contain no words."""
    labels = queries.read_table(spark, corpus, "labels")
    return drop_low_quality(docs, labels, **queries.document_site_columns())


def remove_copies(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """Drop exact duplicates, keeping the largest id per text. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """Drop near-duplicates by shingle similarity, keeping the smallest id per connected component.

    Documents with no words are always kept.
    """
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def mix_sources(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """Upsample or downsample each source to its target, and return documents in training order."""
    return apply_curriculum(docs, queries.build_default_curriculum(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """Tokenize every row, including duplicates, and verify it decodes. Null text has no tokens."""
    return queries.get_token_table(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_copies),
    ("minhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_tokens),
]


def run(spark: SparkSession, corpus: str) -> DataFrame:
    """Apply the ``STAGES`` to a corpus's documents, materializing each intermediate result."""
    docs = queries.read_table(spark, corpus, "documents")
    *earlier_stages, (_, last_stage) = STAGES
    for _, stage in earlier_stages:
        previous_docs = docs
        docs = materialize(stage(spark, docs, corpus))
        delete_materialized(previous_docs)
    return last_stage(spark, docs, corpus)


def main() -> None:
    """Run the pipeline with the input and output paths given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the tokens")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
