from pyspark.sql import functions as F

from tallyard.llm.syncmers import (
    Syncmers,
    aligned_passages,
    fingerprint_documents,
    likeness,
)
from tallyard.operators.frames import create_small_df
from tests.llm.compare import assert_native_plan
from tests.llm.texts import documents, make_random_text


def evaluate_pair(spark, compare_fn, left_text: str, right_text: str):
    anchor_cols = [Syncmers().anchors(F.col(name)).alias(name) for name in "ab"]
    pair_df = create_small_df(
        spark, [(left_text, right_text)], "a string, b string"
    ).select(*anchor_cols)
    return pair_df.select(compare_fn(F.col("a"), F.col("b"))).first()[0]


def test_anchors_are_kmers_with_minimum_smer_at_either_end(spark):
    words = make_random_text(1, 300).split()
    smers_df = create_small_df(
        spark, list(zip(words, words[1:], words[2:])), "a string, b string, c string"
    )
    smer_hashes = [
        row[0] for row in smers_df.select(F.xxhash64(*map(F.xxhash64, "abc"))).collect()
    ]
    expected = [
        i
        for i in range(len(words) - 7)
        if min(smer_hashes[i : i + 6]) in (smer_hashes[i], smer_hashes[i + 5])
    ]

    result_df = fingerprint_documents(
        documents(spark, [(1, " ".join(words))]), Syncmers(k=8, s=3)
    )
    assert [anchor.position for anchor in result_df.first().anchors] == expected
    assert max(next_pos - pos for pos, next_pos in zip(expected, expected[1:])) <= 8 - 3
    assert_native_plan(result_df)


def test_passage_anchors_are_context_independent(spark):
    passage = make_random_text(1, 80)

    def find_missing_anchors(standalone, embedded):
        return F.array_except(standalone["hash"], embedded["hash"])

    assert (
        evaluate_pair(
            spark,
            find_missing_anchors,
            passage,
            f"{make_random_text(2, 37)} {passage.upper()}\n{make_random_text(3, 5)}",
        )
        == []
    )


def test_aligns_reordered_passages(spark):
    first = make_random_text(1, 100)
    second = make_random_text(2, 60)
    passages = evaluate_pair(
        spark,
        aligned_passages,
        f"{first} {second}",
        f"{second} {make_random_text(3, 15)} {first}",
    )
    assert [passage.other_start - passage.start for passage in passages] == [75, -100]
    assert 94 <= passages[0].n_words <= 100 and 54 <= passages[1].n_words <= 60
    assert evaluate_pair(spark, aligned_passages, first, second) == []


def test_similarity_reflects_text_overlap(spark):
    cjk_text = "".join(chr(0x4E00 + 7 * i) for i in range(600))
    assert (
        0.4
        < evaluate_pair(
            spark,
            likeness,
            make_random_text(1, 600),
            f"{make_random_text(1, 400)} {make_random_text(2, 200)}",
        )
        < 0.6
    )
    assert 0.4 < evaluate_pair(spark, likeness, cjk_text, cjk_text[:300]) < 0.6
    assert (
        evaluate_pair(spark, likeness, make_random_text(1, 50), make_random_text(2, 50))
        == 0
    )
    assert evaluate_pair(spark, likeness, None, "") == 1


def test_fingerprints_cover_full_text_of_edge_case_rows(spark):
    long_text = make_random_text(1, 200_000)
    rows = [
        (1, None),
        (2, " "),
        (3, "one"),
        (3, "one"),
        (None, "two"),
        (4, long_text),
        (5, f"{long_text} {make_random_text(2, 9)}"),
    ]
    actual = (
        fingerprint_documents(documents(spark, rows))
        .select("doc_id", "fingerprint", "`a.b`")
        .collect()
    )
    fingerprints = {row.doc_id: row.fingerprint for row in actual}
    assert (
        len(actual) == 7
        and fingerprints[1] == fingerprints[2]
        and len(set(fingerprints.values())) == 5
    )
    assert fingerprint_documents(documents(spark, [])).collect() == []
