"""Queries that run each operator with its production settings on a full corpus directory.

The directory contains ``documents``, ``labels``, ``embeddings``, ``pages`` and ``conversations``,
each as a ``<name>.parquet`` file or directory.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm import chat, mixing, tokenization, toxicity
from chartlake.llm.documents import deduplicate_by_key, text_or_empty
from chartlake.llm.embedding_dedup import embedding_duplicates
from chartlake.llm.exact_dedup import exact_duplicates
from chartlake.llm.licenses import scan_licenses
from chartlake.llm.near_dedup import near_duplicates
from chartlake.llm.quality import score_quality
from chartlake.llm.urls import Rule, filter_urls, extract_path
from chartlake.operators.joins import lookup_join

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

# Source weights at the start, middle and end of training. The schedules average 5, 2 and 1: the
# first decays (bulk sources), the second is constant, and the third ramps up at the end.
WEIGHT_SCHEDULES = ((6, 6, 2), (2, 2, 2), (0.5, 0.5, 2.5))


def read_table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus}/{name}.parquet")


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL that reproduces the named query on the corpus tables."""
    return (Path(__file__).with_name("sql") / f"{name}.sql").read_text(encoding="utf-8")


def document_site_columns() -> dict[str, Column]:
    """Use the source as the host and the language as the path, since documents have no URL."""
    return {"host": F.col("source"), "path": F.col("lang")}


def get_token_table(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenize documents and return only ``doc_id`` and the token columns."""
    model = tokenization.load_model(model_path)
    return tokenization.encode(docs.select("doc_id", "text"), model).drop("text")


def build_default_curriculum(docs: DataFrame) -> DataFrame:
    """Plan a mix the size of ``docs``, assigning ``WEIGHT_SCHEDULES`` to sources round-robin."""
    sizes = mixing.document_sizes(docs)
    return mixing.plan_curriculum(
        sizes, mixing.assign_schedules_round_robin(sizes, WEIGHT_SCHEDULES)
    )


def document_tokens(
    spark: SparkSession, corpus: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return get_token_table(read_table(spark, corpus, "documents"), model_path)


def near_duplicate_components(spark: SparkSession, corpus: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.85."""
    return near_duplicates(read_table(spark, corpus, "documents"), threshold=0.85)


def exact_duplicate_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Group identical texts and include each text's SHA-256 digest for auditing."""
    docs = deduplicate_by_key(read_table(spark, corpus, "documents"))
    digests = docs.select("doc_id", F.sha2(text_or_empty(), 256).alias("text_sha256"))
    return exact_duplicates(docs).join(digests, "doc_id")


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Return per-category toxicity probabilities and a ``toxic`` flag for each document."""
    docs = read_table(spark, corpus, "documents")
    labels = read_table(spark, corpus, "labels")
    examples = toxicity.with_categories(
        toxicity.sample_labelled_examples(docs, labels, ["toxic"])
    )
    chain = toxicity.train_chain(examples, [*toxicity.CATEGORY_KEYWORDS, "toxic"])
    score_columns = (f"{category}_score" for category in toxicity.CATEGORY_KEYWORDS)
    return toxicity.score_toxicity(docs, chain).selectExpr(
        "doc_id", "toxic_score > 0.5 AS toxic", "toxic_score", *score_columns
    )


def conversation_digests(spark: SparkSession, corpus: str) -> DataFrame:
    """Return digests of the turns and loss mask parsed back from each formatted conversation."""
    turns = read_table(spark, corpus, "conversations")
    return chat.compute_round_trip_digests(chat.format_conversations(turns))


def embedding_duplicate_components(spark: SparkSession, corpus: str) -> DataFrame:
    """Cluster embeddings that share a label and have a cosine similarity of at least 0.98."""
    return embedding_duplicates(read_table(spark, corpus, "embeddings"), threshold=0.98)


def url_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Return whether each page is allowed, joining labels on its URL path's trailing doc id."""
    doc_id = F.regexp_extract(extract_path(F.col("url")), r"/([0-9]+)(?:\.\w+|/)?\z", 1)
    pages = read_table(spark, corpus, "pages").select(
        "page_id", "url", doc_id.try_cast("bigint").alias("doc_id")
    )
    labels = read_table(spark, corpus, "labels").groupBy("doc_id")
    labelled = lookup_join(
        pages, labels.agg(F.expr("max(quality) = 0 AS bad")), "doc_id", "left"
    )
    return filter_urls(labelled, URL_RULES)


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it is kept."""
    docs = read_table(spark, corpus, "documents")
    labels = read_table(spark, corpus, "labels")
    return score_quality(docs, labels, **document_site_columns())


def license_findings(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's license labels and the count and positions of base phrase matches."""
    base_matches = F.filter("detections", lambda match: match["base"])
    return scan_licenses(read_table(spark, corpus, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["start"]).cast("bigint").alias("first_word"),
        F.array_max(base_matches["start"]).cast("bigint").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def source_mix(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's sampled word count and positions in the training mix."""
    return build_default_curriculum(read_table(spark, corpus, "documents"))
