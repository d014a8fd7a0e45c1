"""Jobs that run the operators on the stored ``documents`` and ``labels`` tables with production settings."""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.llm.bpe import encode_texts, load_tokenizer
from tallyard.llm.corpus import with_struct_fields
from tallyard.llm.exact_dedup import find_exact_duplicates
from tallyard.llm.jaccard import Similarity, jaccard_join
from tallyard.llm.language import identify_languages, train_language_model
from tallyard.llm.licenses import scan_licenses
from tallyard.llm.mixing import Recipe, mix_sources, word_count
from tallyard.llm.recipes import PRETRAINING, with_domain
from tallyard.llm.tasks import apply_in_blocks, flatten_with_offsets
from tallyard.llm.toxicity import score_toxicity, train_toxicity
from tallyard.sources import Source, open_store


def load_documents(spark: SparkSession, source: Source) -> DataFrame:
    return open_store(source).read(spark, "documents")


def duplicate_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(load_documents(spark, source)).drop("text_hash")


def token_digests(
    spark: SparkSession, source: Source, ranks_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    tokenizer = load_tokenizer(spark, ranks_file)

    def digest_and_decode(ids: pa.Array) -> pa.Array:
        """Hash and decode the ids in one step, since each Python step in a plan needs its own worker per task."""
        return pa.StructArray.from_arrays(
            [_digest_ids(ids), tokenizer.decode(ids)], ["ids_sha256", "decoded"]
        )

    encoded = encode_texts(load_documents(spark, source), tokenizer).select(
        "doc_id", "ids"
    )
    return with_struct_fields(
        encoded,
        apply_in_blocks(
            digest_and_decode, F.col("ids"), "ids_sha256 string, decoded binary"
        ),
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_licenses(spark: SparkSession, source: Source) -> DataFrame:
    """Detect the licences that match each document's full text or one of its paragraphs or lines."""
    return scan_licenses(load_documents(spark, source))


def source_mixture(
    spark: SparkSession, source: Source, recipe: Recipe = PRETRAINING
) -> DataFrame:
    """Return the training mixture manifest, with one row per sampled document and epoch."""
    docs = with_domain(load_documents(spark, source)).withColumn(
        "n_tokens", word_count()
    )
    mixture = mix_sources(docs, recipe, F.col("n_tokens"))
    return mixture.select("doc_id", "domain", "lang", "source", "epoch", "n_tokens")


def toxicity_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score every document for toxicity with a model trained without the labels of the ``held_out`` third."""
    docs = load_documents(spark, source)
    held_out = _in_fold(1, of=3)
    model = train_toxicity(
        docs, open_store(source).read(spark, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def language_predictions(spark: SparkSession, source: Source) -> DataFrame:
    """Predict every document's language with dictionaries built without the ``held_out`` quarter."""
    docs = load_documents(spark, source)
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_copy_components(spark: SparkSession, source: Source) -> DataFrame:
    """Group near-duplicates into connected components, using Jaccard similarity >= 0.9 on three-word shingles."""
    return jaccard_join(
        load_documents(spark, source), Similarity(width=3, threshold=0.9)
    ).drop("text_hash")


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _digest_ids(id_lists: pa.Array) -> pa.Array:
    """Return the SHA-256 digest of each id list, serialized as little-endian unsigned 32-bit integers."""
    ids, offsets = flatten_with_offsets(id_lists)
    return pa.array(
        [
            hashlib.sha256(row).hexdigest()
            for row in np.split(ids.astype("<u4"), offsets[1:-1])
        ]
    )
