"""The Jaccard threshold for near-duplicates and the bounds derived from it, computed with integer arithmetic."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np

from tallyard.llm.hashing import distinct, hash_shingles


@dataclass(frozen=True)
class Similarity:
    """Two texts match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must be above 0 and at most 1"
            )

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles.

        Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text with at least one word but
        fewer than ``width`` yields a single shingle.
        """
        return distinct(hash_shingles(text.lower().split(), self.width))

    def links(
        self, overlap: np.ndarray, size: int, other_sizes: np.ndarray
    ) -> np.ndarray:
        numerator, denominator = self._ratio
        return denominator * overlap >= numerator * (size + other_sizes - overlap)

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of shingles that a set of this size must share with any matching set."""
        numerator, denominator = self._ratio
        return -(-size * numerator // denominator)

    def reach(self, size: int, max_overlap: np.ndarray) -> np.ndarray:
        """Return the largest set size that can match a set of this size, sharing at most ``max_overlap`` shingles."""
        numerator, denominator = self._ratio
        return max_overlap * (numerator + denominator) // numerator - size
