"""Pipeline that turns raw documents into a tokenised training mixture.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve the input columns, regardless of name. Texts are never truncated, and empty input yields empty output.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.llm.bpe import encode_and_verify, load_tokenizer
from tallyard.llm.exact_dedup import drop_exact_duplicates
from tallyard.llm.jaccard import Similarity, drop_near_duplicates
from tallyard.llm.language import identify_languages, train_language_model
from tallyard.llm.mixing import mix_sources
from tallyard.llm.queries import load_documents
from tallyard.llm.recipes import PRETRAINING, with_domain
from tallyard.sources.scratch import materialize_and_clean_up

# Limit to one epoch so that mixing does not reintroduce duplicates after deduplication.
MIXTURE = replace(PRETRAINING, share=0.8, max_epochs=1)


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the documents' labels and drop documents it cannot classify confidently.

    Texts that are null or contain no letters are dropped. Unlabelled rows are classified like any other, and duplicate
    rows are kept or dropped together. If no row has a label, there are no known languages and all rows are dropped.
    """
    classified_df = identify_languages(
        _with_document_struct(docs, "text"), train_language_model(docs)
    )
    return classified_df.filter(~F.col("rejected")).select("document.*")


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the longest.

    Ties are broken by smallest id, nulls last. Null and empty texts are equal, and duplicate rows collapse to one.
    """
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates (Jaccard threshold 0.8 on five-word shingles) and keep the smallest id per cluster.

    Null ids sort last, and duplicate rows collapse to one. Texts that are null or have no words never match.
    """
    return drop_near_duplicates(docs, Similarity(width=5, threshold=0.8))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample 80% of the corpus by word count, matching the domain, language and source weights as closely as possible.

    A null language or source is its own group. Null texts have no words. Duplicate rows are kept or dropped together.
    """
    return mix_sources(
        with_domain(_with_document_struct(docs, "doc_id", "text", "lang", "source")),
        MIXTURE,
    ).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ``ids`` and check that they decode to the original text.

    Null and empty texts have no tokens. Every row is encoded, including duplicates. Extra columns are dropped.
    """
    encoded_df = encode_and_verify(docs, load_tokenizer(spark))
    n_tokens = F.size("ids").cast("bigint").alias("n_tokens")
    return encoded_df.select("doc_id", "lang", "source", n_tokens, "ids", "round_trips")


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("mixing", mix_to_target_weights),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each stage's output to shared storage."""
    docs = load_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_and_clean_up(
            spark, partial(stage, spark, docs, sf_dir), name
        )
    return docs


def _with_document_struct(docs: DataFrame, *input_columns: str) -> DataFrame:
    """Select the input columns plus the full row as a ``document`` struct, so added columns cannot overwrite it."""
    return docs.select(F.struct("*").alias("document"), *input_columns)
