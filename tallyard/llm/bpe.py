"""Byte-level BPE encoding and decoding using a merge ranks file. Neither operation requires a shuffle."""

import base64
import os
from array import array
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.llm.corpus import text_or_empty, with_struct_fields
from tallyard.llm.pretokenize import PieceFinder
from tallyard.llm.tasks import apply_in_blocks, flatten_with_offsets, sizes_to_offsets
from tallyard.sources.files import SharedPath

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

_PIECE_CACHE_SIZE = 200_000
_MAX_CACHED_PIECE_LENGTH = 64


class Tokenizer:
    """Byte-level BPE tokenizer. A token's id is also its merge rank, and lower ranks are merged first."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks
        self._recent: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.StructArray:
        """Encode each text as token ``ids`` and their starting byte ``offsets`` within the text."""
        utf8, text_offsets = flatten_with_offsets(texts)
        starts = self._finder.piece_starts(utf8, text_offsets)
        bounds = np.append(starts, len(utf8)).astype(np.int32)
        pieces = pa.Array.from_buffers(
            pa.binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(utf8)]
        )
        dict_array = pieces.dictionary_encode()
        piece_token_ids = pa.array(
            self._packed_ids(dict_array.dictionary.to_numpy(zero_copy_only=False)),
            pa.binary(),
        )
        packed, piece_offsets = flatten_with_offsets(
            piece_token_ids.take(dict_array.indices)
        )

        ids = packed.view(np.int32)
        row_offsets = piece_offsets[np.searchsorted(starts, text_offsets)] // 4
        offsets = sizes_to_offsets(self._lengths[ids])[:-1] - np.repeat(
            text_offsets[:-1], np.diff(row_offsets)
        )
        columns = [
            pa.ListArray.from_arrays(row_offsets, values)
            for values in (ids, offsets.astype(np.int32))
        ]
        return pa.StructArray.from_arrays(columns, ["ids", "offsets"])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids, row_offsets = flatten_with_offsets(id_lists)
        if len(ids) and not (
            0 <= ids.min()
            and ids.max() < len(self._tokens)
            and self._lengths[ids].all()
        ):
            raise ValueError("A token id is not in the vocabulary")
        decoded, token_offsets = flatten_with_offsets(self._tokens.take(ids))
        buffers = [
            None,
            pa.py_buffer(token_offsets[row_offsets]),
            pa.py_buffer(decoded),
        ]
        return pa.Array.from_buffers(pa.binary(), len(id_lists), buffers)

    @cached_property
    def _finder(self) -> PieceFinder:
        return PieceFinder()

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_id = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [tokens_by_id.get(rank, b"") for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.diff(flatten_with_offsets(self._tokens)[1])

    def _packed_ids(self, pieces: np.ndarray) -> list[bytes]:
        """Return each piece's token ids packed as int32. Pieces reused within one cache generation stay cached."""
        if len(self._recent) > _PIECE_CACHE_SIZE:
            self._older, self._recent = self._recent, {}
        return [
            cached or self._remembered(piece)
            for piece, cached in zip(pieces, map(self._recent.get, pieces))
        ]

    def _remembered(self, piece: bytes) -> bytes:
        packed = (
            self._older.pop(piece, None)
            or np.array(merge_pairs(piece, self._ranks), np.int32).tobytes()
        )
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self._recent[piece] = packed
        return packed


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a piece by repeatedly merging the lowest-ranked adjacent pair, breaking ties left to right.

    Text without spaces can form one very large piece. A heap keeps the runtime near-linear, and packing each pair's
    rank and start position into one integer limits memory use to about 60 bytes per input byte.
    """
    get_rank, size = ranks.get, len(piece)
    if piece in ranks:
        return [ranks[piece]]
    # Linked list of tokens, indexed by start position: each token's end (0 once merged into the previous token),
    # the previous token's start, and the rank of the pair it forms with the next token.
    ends = array("i", range(1, size + 2))
    prev_starts = array("i", range(-1, size))
    pair_ranks = [get_rank(piece[pos : pos + 2]) for pos in range(size - 1)] + [None]
    heap = [
        rank * size + pos for pos, rank in enumerate(pair_ranks) if rank is not None
    ]
    heapify(heap)
    while heap:
        rank, start = divmod(heappop(heap), size)
        if pair_ranks[start] != rank:
            continue
        prev_start = prev_starts[start]
        middle = ends[start]
        end = ends[middle]
        ends[start], ends[middle], prev_starts[end], pair_ranks[middle] = (
            end,
            0,
            start,
            None,
        )
        pair_ranks[start] = rank = (
            get_rank(piece[start : ends[end]]) if end < size else None
        )
        if rank is not None:
            heappush(heap, rank * size + start)
        if start:
            pair_ranks[prev_start] = rank = get_rank(piece[prev_start:end])
            if rank is not None:
                heappush(heap, rank * size + prev_start)
    return [ranks[piece[start:end]] for start, end in zip(range(size), ends) if end]


def load_tokenizer(spark: SparkSession, path: str | None = None) -> Tokenizer:
    """Load a ranks file with one base64 token and rank per line. Defaults to the multilingual file in TOKENIZER_DIR."""
    path = (
        path
        or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{MULTILINGUAL_RANKS}"
    )
    lines = map(
        str.split, filter(None, SharedPath(spark, path).read_text().splitlines())
    )
    return Tokenizer({base64.b64decode(token): int(rank) for token, rank in lines})


def encode_texts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add each text's token ``ids`` and their starting UTF-8 byte ``offsets``, without truncation.

    Special token strings are encoded as ordinary text. Null and empty texts have no tokens, and invalid UTF-8
    is replaced with U+FFFD. All rows, including duplicates, and all other columns are preserved. Existing
    ``ids`` and ``offsets`` columns are overwritten.
    """
    return with_struct_fields(
        docs,
        apply_in_blocks(
            tokenizer.encode, _valid_text(), "ids array<int>, offsets array<int>"
        ),
    )


def encode_and_verify(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add token ``ids`` as in ``encode_texts``, plus a ``round_trips`` flag for whether they decode to the exact text.

    Encoding and decoding share one Python operator, since each operator in a plan needs its own worker per task.
    """

    def check_round_trip(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts).field("ids")
        matches_input = pc.equal(tokenizer.decode(ids), texts.cast(pa.binary()))
        return pa.StructArray.from_arrays([ids, matches_input], ["ids", "round_trips"])

    return with_struct_fields(
        docs,
        apply_in_blocks(
            check_round_trip, _valid_text(), "ids array<int>, round_trips boolean"
        ),
    )


def decode_tokens(
    df: DataFrame, tokenizer: Tokenizer, byte_range: tuple[int, int] | None = None
) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column. Null ids give empty bytes, and unknown ids raise an error.

    If a half-open ``byte_range`` is given, only tokens that start within it are decoded, based on the ``offsets``
    column. The result is binary because a token can end in the middle of a multi-byte character.
    """
    ids = F.col("ids")
    if byte_range:
        ids = F.filter(
            ids,
            lambda _, index: F.col("offsets")[index].between(
                byte_range[0], byte_range[1] - 1
            ),
        )
    return df.withColumn("decoded", apply_in_blocks(tokenizer.decode, ids, "binary"))


def _valid_text() -> Column:
    return F.make_valid_utf8(text_or_empty())
