"""Compression-based language identification: predict the language whose dictionary compresses a text best.

Each dictionary is plain text in its language, used as a Zstandard raw-content dictionary.
"""

from functools import cached_property
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.llm.corpus import with_struct_fields
from tallyard.llm.hashing import distinct, hash_shingles, run_start_mask
from tallyard.llm.tasks import apply_in_blocks
from tallyard.operators.frames import collect_small, lookup

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# Texts are compressed in windows of this size, since a long text would soon serve as its own dictionary.
_WINDOW_BYTES = 4096
# Zstandard stores very short inputs uncompressed, so all dictionaries would tie. Padding forces compression.
_PADDING = bytes(64)
_PASSAGE_WORDS = 32
_BOILERPLATE_WORDS = 8


class LanguageModel:
    """Language classifier with one raw-content dictionary per language."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.dictionaries = dict(sorted(dictionaries.items()))

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's language, scored by the relative reduction in compressed size over the runner-up."""
        predictions = [self._verdict(text) for text in texts.to_pylist()]
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    def _verdict(self, text: bytes | None) -> tuple[str, float]:
        if not text or not self.dictionaries:
            return UNDETERMINED, 0.0
        windows = [
            text[start : start + _WINDOW_BYTES] + _PADDING
            for start in range(0, len(text), _WINDOW_BYTES)
        ]
        sizes = [
            sum(map(len, map(compressor.compress, windows)))
            for compressor in self._compressors
        ]
        best_index = int(np.argmin(sizes[: len(self.dictionaries)]))
        best_size = sizes.pop(best_index)
        return list(self.dictionaries)[best_index], max(0.0, 1 - best_size / min(sizes))

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        """One compressor per language, plus an empty-dictionary baseline if there is only one language."""
        contents = list(self.dictionaries.values())
        return [
            _build_compressor(content)
            for content in (contents if len(contents) > 1 else [*contents, b""])
        ]


def train_language_model(
    labelled_docs: DataFrame,
    rows_per_language: int = 700,
    dictionary_bytes: int = 128 << 10,
) -> LanguageModel:
    """Build a dictionary for each ``lang`` from passages of at most ``rows_per_language`` of its distinct texts.

    Texts are sampled by hash, so the model is deterministic regardless of partitioning.
    Rows with a null language or no letters are ignored.
    """
    is_valid = F.col("lang").isNotNull() & _has_letter()
    texts = labelled_docs.filter(is_valid).select(
        "lang", "text", (F.xxhash64("text") / 2.0**64 + 0.5).alias("draw")
    )
    counts = collect_small(
        texts.groupBy("lang").agg(F.approx_count_distinct("draw")),
        MAX_LANGUAGES,
        "languages",
    )
    # Downsample first so that only a small multiple of the sample size is ranked, however large a language is.
    fractions = {
        lang: (2 * rows_per_language + 50) / n_texts for lang, n_texts in counts
    }
    downsampled = texts.filter(
        F.col("draw") <= lookup(F.col("lang"), fractions)
    ).distinct()
    ranked = downsampled.withColumn(
        "place", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    sample = ranked.filter(F.col("place") <= rows_per_language).select(
        "lang", "place", _normalized_text().alias("text")
    )

    def build_language_dictionary(group: pa.Table) -> pa.Table:
        content = _build_dictionary(
            group.sort_by("place")["text"].to_pylist(), dictionary_bytes
        )
        return pa.table({"lang": group["lang"][:1], "content": [content]})

    dictionaries = sample.groupBy("lang").applyInArrow(
        build_language_dictionary, "lang string, content binary"
    )
    return LanguageModel(
        {lang: bytes(content) for lang, content in dictionaries.collect()}
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.02
) -> DataFrame:
    """Add ``lang_pred``, its margin over the runner-up as ``score`` (0 to 1), and a ``rejected`` flag.

    Prediction uses the full text and no other column, and needs no shuffle. A margin below ``min_margin`` is
    rejected, but ``lang_pred`` still holds the best guess; ties go to the first language by name. If the text is
    null or has no letters, or the model has no languages, the result is ``und`` with score 0 and is rejected. All
    rows, including duplicates, are kept with their other columns; the three new columns overwrite existing ones.
    """
    scored = with_struct_fields(
        docs,
        apply_in_blocks(
            model.classify, _normalized_text(), "lang_pred string, score double"
        ),
    )
    return scored.withColumn(
        "rejected", (F.col("lang_pred") == UNDETERMINED) | (F.col("score") < min_margin)
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _normalized_text() -> Column:
    """Normalize text to lowercase words surrounded by single spaces, so that formatting and digits are ignored."""
    padded = F.concat(F.lit(" "), F.lower("text"), F.lit(" "))
    return F.when(_has_letter(), F.regexp_replace(padded, r"[^\p{L}\p{M}]+", " ")).cast(
        "binary"
    )


def _build_dictionary(texts: list[bytes], size: int) -> bytes:
    """Build a dictionary from random passages, sampled round-robin across the texts so that no text dominates.

    Passages shared by several texts are ranked last. They are boilerplate, often in another language, and would
    bias every document that contains them towards this language.
    """
    rng = np.random.default_rng(0)
    shingles = [hash_shingles(text.split(), _BOILERPLATE_WORDS) for text in texts]
    sorted_shingles = np.sort(np.concatenate([distinct(hashes) for hashes in shingles]))
    shared_shingles = set(sorted_shingles[~run_start_mask(sorted_shingles)].tolist())

    ranked = []
    for text, text_shingles in zip(texts, shingles):
        words = text.split()
        for rank, start in enumerate(
            rng.permutation(range(0, len(words), _PASSAGE_WORDS))
        ):
            end = start + _PASSAGE_WORDS
            overlapping_shingles = text_shingles[
                max(start - _BOILERPLATE_WORDS + 1, 0) : end
            ].tolist()
            ranked.append(
                (
                    (not shared_shingles.isdisjoint(overlapping_shingles), rank),
                    b" ".join(words[start:end]),
                )
            )
    passages = dict.fromkeys(
        passage for _, passage in sorted(ranked, key=itemgetter(0))
    )
    return b" ".join([b"", *passages, b""])[:size]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    bits = max(len(content), _WINDOW_BYTES).bit_length()
    parameters = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=bits + 1,
        hash_log=bits - 1,
        chain_log=bits - 1,
        search_log=2,
        min_match=4,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content.ljust(8), zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
