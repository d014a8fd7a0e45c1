import base64
import hashlib
import os
import struct
import sys
import tracemalloc
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyard.llm.bpe import (
    MULTILINGUAL_RANKS,
    Tokenizer,
    decode_tokens,
    encode_and_verify,
    encode_texts,
    load_tokenizer,
    merge_pairs,
)
from tallyard.llm.queries import load_documents, token_digests
from tests.llm.texts import documents, make_random_text
from tests.plan_checks import get_shuffle_partitionings

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
FRAGMENTS = [*"''  \n\tstrevmldS1²!.é語😀\u00a0\u0085\x1c\u0301", "'ll", "'re", " the"]


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    lines = (
        (Path(os.environ["TOKENIZER_DIR"]) / MULTILINGUAL_RANKS)
        .read_text()
        .splitlines()
    )
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)}


@pytest.fixture(scope="module")
def tokenizer(ranks) -> Tokenizer:
    return Tokenizer(ranks)


@pytest.fixture(scope="module")
def standard(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "standard",
        pat_str=PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, standard, texts):
    encoded = tokenizer.encode(pa.array(texts))
    assert encoded.field("ids").to_pylist() == [
        standard.encode_ordinary(text) for text in texts
    ]
    assert tokenizer.decode(encoded.field("ids")).to_pylist() == [
        text.encode() for text in texts
    ]
    for row in encoded.to_pylist():
        assert (
            row["offsets"]
            == list(
                accumulate(
                    map(len, standard.decode_tokens_bytes(row["ids"])), initial=0
                )
            )[:-1]
        )


def test_unicode_character_classes_match_tiktoken(tokenizer, standard):
    text = "".join(
        f"{chr(cp)}'s"
        for cp in range(0, sys.maxunicode, 23)
        if not 0xD800 <= cp <= 0xDFFF
    )
    assert tokenizer.encode(pa.array([text]))[0][
        "ids"
    ].as_py() == standard.encode_ordinary(text)


@pytest.mark.parametrize("letters", ["a", "then", "語言"])
def test_merge_pairs_memory_is_bounded_for_long_text_without_spaces(
    ranks, standard, letters
):
    piece = (letters * 10_001).encode()
    tracemalloc.start()
    ids = merge_pairs(piece, ranks)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert ids == standard.encode_ordinary(piece.decode())
    assert peak_bytes < 80 * len(piece)


def test_rejects_unknown_ids_and_incomplete_vocabulary(tokenizer):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        tokenizer.decode(pa.array([[50_256]], pa.list_(pa.int32())))
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer({b"a": 0})


def test_edge_case_rows_round_trip(spark, standard):
    rows = [
        (1, None),
        (2, ""),
        (3, "<|endoftext|>"),
        (3, "<|endoftext|>"),
        (None, "ab" * 30_000),
    ]
    rows += [(4, make_random_text(0, 300) * 1200)]
    tokenizer = load_tokenizer(spark)
    actual = (
        decode_tokens(encode_texts(documents(spark, rows), tokenizer), tokenizer)
        .toArrow()
        .to_pylist()
    )
    assert len(actual) == len(rows)
    for row in actual:
        text = row["text"] or ""
        assert (row["ids"], row["decoded"], row["a.b"]) == (
            standard.encode_ordinary(text),
            text.encode(),
            "extra",
        )
    assert encode_texts(documents(spark, []), tokenizer).collect() == []


@pytest.mark.parametrize("wide_offsets", ["false", "true"])
def test_encode_and_verify_supports_regular_and_large_arrow_types(
    spark, configure, standard, wide_offsets
):
    texts = [
        None,
        "",
        "één 語 it's",
        "  two\n\nlines",
        make_random_text(3, 500),
        "last",
    ]
    docs_df = documents(spark, enumerate(texts))
    configure({"spark.sql.execution.arrow.useLargeVarTypes": wide_offsets})
    actual = (
        encode_and_verify(docs_df, load_tokenizer(spark))
        .select("doc_id", "ids", "round_trips")
        .collect()
    )
    assert sorted(map(tuple, actual)) == [
        (n, standard.encode_ordinary(t or ""), True) for n, t in enumerate(texts)
    ]


def test_decodes_byte_range_using_offsets(spark):
    tokenizer = load_tokenizer(spark)
    encoded_df = encode_texts(documents(spark, [(1, "één two three four")]), tokenizer)
    assert (
        decode_tokens(encoded_df, tokenizer, byte_range=(5, 15)).first().decoded
        == b" two three"
    )


def test_token_digests_match_tiktoken(spark, standard, small_source):
    expected = {}
    for row in load_documents(spark, small_source).collect():
        ids = standard.encode_ordinary(row.text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), row.text.encode())
        )
        expected[row.doc_id] = (len(ids), *digests)
    result_df = token_digests(spark, small_source)
    assert not get_shuffle_partitionings(result_df)
    assert {row.doc_id: tuple(row[1:]) for row in result_df.collect()} == expected
