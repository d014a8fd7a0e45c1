"""Document fingerprinting with closed syncmers (Edgar, 2021), using native column expressions.

Tokens are words. A k-mer (k consecutive words) is a *closed syncmer* if its first or last s-mer has the minimum
hash. Selection depends only on the k-mer itself, so a passage yields the same *anchors* at any position, and an edit
affects only the anchors it overlaps. About 2 / (k - s + 1) of all k-mers are selected, and any passage of
2k - s - 1 words contains at least one.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm.corpus import text_or_empty

# Thai, Lao, kana and Han are written without spaces, so each character is tokenized as a word.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{3040}-\x{9FFF}"
_WORD_PATTERN = rf"[^\x00-\x20{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"


@dataclass(frozen=True)
class Syncmers:
    """Syncmer parameters: the k-mer (anchor) length and the s-mer length used for selection, both in words."""

    k: int = 6
    s: int = 2

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("Syncmers need 0 < s < k")

    def anchors(self, text: Column) -> Column:
        """Return the ``position`` (zero-based word index) and ``hash`` of each closed syncmer, in order.

        Case and whitespace are ignored. A text too short to contain a syncmer, including a null or empty one, gets
        a single anchor covering the whole text.
        """
        words = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD_PATTERN), 0
        )
        return _let(
            F.transform(words, lambda word: F.xxhash64(word)), self._anchors_of_words
        )

    def _anchors_of_words(self, words: Column) -> Column:
        last_offset = self.k - self.s

        def hash_ngram(start: Column, length: int) -> Column:
            return F.xxhash64(*(words[start + offset] for offset in range(length)))

        def find_syncmer_starts(hashes: Column) -> Column:
            def is_closed_syncmer(i: Column) -> Column:
                return F.least(hashes[i], hashes[i + last_offset]) == F.least(
                    *(hashes[i + j] for j in range(last_offset + 1))
                )

            return F.filter(_window_starts(words, self.k), is_closed_syncmer)

        def build_anchors(starts: Column) -> Column:
            anchors = F.transform(
                starts, lambda start: _anchor_struct(start, hash_ngram(start, self.k))
            )
            return F.when(F.size(starts) > 0, anchors).otherwise(
                F.array(_anchor_struct(F.lit(0), F.xxhash64(words)))
            )

        smer_hashes = F.transform(
            _window_starts(words, self.s), lambda start: hash_ngram(start, self.s)
        )
        return _let(_let(smer_hashes, find_syncmer_starts), build_anchors)


def fingerprint_documents(
    docs: DataFrame, syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Add the ``anchors`` of each document's full text and a ``fingerprint`` derived from them, without a shuffle.

    Null text is treated as empty. All rows, including duplicates, and all other columns are preserved. Existing
    ``anchors`` and ``fingerprint`` columns are overwritten.
    """
    anchors_df = docs.withColumn("anchors", syncmers.anchors(text_or_empty()))
    return anchors_df.withColumn("fingerprint", digest(F.col("anchors")))


def digest(anchors: Column) -> Column:
    """Hash the anchors, including their positions, to a 32-character hex string."""
    return F.format_string(
        "%016x%016x", F.xxhash64(anchors), F.xxhash64(F.size(anchors), anchors)
    )


def likeness(first: Column, second: Column) -> Column:
    """Return the Jaccard similarity (0 to 1) of two texts' anchor hashes, ignoring position."""
    intersection_size = F.size(F.array_intersect(first["hash"], second["hash"]))
    return intersection_size / F.size(F.array_union(first["hash"], second["hash"]))


def aligned_passages(
    first: Column, second: Column, syncmers: Syncmers = Syncmers()
) -> Column:
    """Return the passages shared by two texts as structs of ``start``, ``other_start`` and ``n_words``.

    A passage is a run of matching anchors with a constant position shift. Only anchors that occur exactly once in
    each text are matched, since repeated anchors are ambiguous.
    """

    def tag_with_side(anchors: Column, side: int) -> Column:
        return F.transform(
            anchors,
            lambda x: _named_struct(hash=x["hash"], side=F.lit(side), at=x["position"]),
        )

    def find_matches(merged: Column) -> Column:
        def is_unique_match(i: Column) -> Column:
            anchor_hash = merged[i]["hash"]
            same_prev, same_next, same_after_next = (
                F.get(merged, i + j)["hash"].eqNullSafe(anchor_hash) for j in (-1, 1, 2)
            )
            return (
                same_next
                & ~same_prev
                & ~same_after_next
                & (merged[i]["side"] < merged[i + 1]["side"])
            )

        def build_match(i: Column) -> Column:
            return _named_struct(
                start=merged[i]["at"], shift=merged[i + 1]["at"] - merged[i]["at"]
            )

        return F.sort_array(
            F.transform(
                F.filter(_window_starts(merged, 2), is_unique_match), build_match
            )
        )

    def merge_into_passages(matches: Column) -> Column:
        def find_boundaries(step: int) -> Column:
            return F.filter(
                matches,
                lambda match, i: ~match["shift"].eqNullSafe(
                    F.get(matches, i + step)["shift"]
                ),
            )

        def build_passage(first_match: Column, last_match: Column) -> Column:
            start = first_match["start"]
            end = last_match["start"] + syncmers.k
            return _named_struct(
                start=start,
                other_start=start + first_match["shift"],
                n_words=end - start,
            )

        return F.zip_with(find_boundaries(-1), find_boundaries(1), build_passage)

    return _let(
        _let(
            F.sort_array(F.concat(tag_with_side(first, 0), tag_with_side(second, 1))),
            find_matches,
        ),
        merge_into_passages,
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be recomputed per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _window_starts(items: Column, length: int) -> Column:
    """Return the start index of every sliding window of ``length`` items."""
    return F.when(
        F.size(items) >= length, F.sequence(F.lit(0), F.size(items) - length)
    ).otherwise(F.array())


def _anchor_struct(position: Column, hash_value: Column) -> Column:
    return _named_struct(position=position, hash=hash_value)


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
