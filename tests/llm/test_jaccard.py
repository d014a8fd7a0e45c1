import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyard.llm import plain_sql
from tallyard.llm.components import connected_components
from tallyard.llm.jaccard import Similarity, drop_near_duplicates, jaccard_join, tiles
from tallyard.llm.jaccard.prefixes import (
    PREFIX_ORDERINGS,
    partition_shards_round_robin,
    profile_documents,
)
from tallyard.llm.jaccard.tally import KeyCounter
from tallyard.llm.queries import near_copy_components
from tallyard.operators.frames import create_small_df
from tests.llm.compare import assert_matches_sql
from tests.llm.texts import documents, make_random_text
from tests.plan_checks import get_shuffle_partitionings


def make_near_duplicate_texts() -> list[str]:
    """Generate chained and branching edits on both sides of the threshold, excerpts, and texts sharing a passage."""
    rng, texts = random.Random(5), []
    for group in range(6):
        variants = [make_random_text(group, rng.randrange(30, 120)).split()]
        for _ in range(35):
            words = list(variants[-1] if group % 2 else rng.choice(variants))
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = f"edit{rng.randrange(30)}"
            variants.append(words[: len(words) - rng.randrange(2)])
        texts += map(" ".join, variants)
    texts += [
        f"{make_random_text(99, 60)} {make_random_text(200 + n, n)}" for n in range(30)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(1, 14))) for _ in range(40)]
    rng.shuffle(texts)
    return texts


def cluster_brute_force(texts: list[str], width: int, threshold: float) -> list[tuple]:
    tokenized = [text.split() for text in texts]
    shingles = [
        {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}
        for words in tokenized
    ]
    labels, link_counts = list(range(len(texts))), Counter()
    for x, y in combinations(range(len(texts)), 2):
        if len(shingles[x] & shingles[y]) >= Fraction(str(threshold)) * len(
            shingles[x] | shingles[y]
        ):
            link_counts.update((x, y))
            low, high = sorted((labels[x], labels[y]))
            labels = [low if label == high else label for label in labels]
    return [(n, len(shingles[n]), labels[n], link_counts[n]) for n in range(len(texts))]


@pytest.mark.parametrize(
    "width, threshold, cell_shingles", [(3, 0.9, 1 << 20), (5, 0.8, 2048)]
)
def test_components_and_link_counts_match_brute_force(
    spark, width, threshold, cell_shingles
):
    texts = make_near_duplicate_texts()
    result_df = jaccard_join(
        documents(spark, enumerate(texts)),
        Similarity(width, threshold),
        True,
        cell_shingles,
    )
    rows = result_df.select("doc_id", "n_shingles", "component_id", "n_links").collect()
    assert sorted(map(tuple, rows)) == cluster_brute_force(texts, width, threshold)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = make_random_text(1, 12).split()
    long_text = make_random_text(2, 400_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Hi  THERE"),
        (5, "hi\x0bthere"),
        (6, "É"),
        (7, "é"),
    ]
    rows += [
        (8, "x y z"),
        (8, "x y z"),
        (None, "x y z"),
        (None, "alone"),
        (9, long_text),
        (10, long_text + " end"),
    ]
    rows += [
        (11, " ".join(words)),
        (12, " ".join(words[:11])),
        (13, " ".join(words[:10])),
    ]
    result_df = jaccard_join(documents(spark, rows), Similarity(3, 0.9))
    assert Counter(
        map(
            tuple,
            result_df.select("doc_id", "n_shingles", "component_id", "kept").collect(),
        )
    ) == Counter(
        [
            (1, 0, 1, True),
            (2, 0, 2, True),
            (3, 0, 3, True),
            (4, 1, 4, True),
            (5, 1, 4, False),
            (6, 1, 6, True),
        ]
        + [
            (7, 1, 7, True),
            (8, 1, 8, True),
            (8, 1, 8, False),
            (None, 1, 8, False),
            (None, 1, None, True),
        ]
        + [
            (9, 399_998, 9, True),
            (10, 399_999, 9, False),
            (11, 10, 11, True),
            (12, 9, 11, False),
            (13, 8, 13, True),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.count() == 0 and deduped_df.columns == docs_df.columns


def test_shared_boilerplate_produces_no_prefixes(spark):
    texts = [
        f"{make_random_text(0, 200)} {make_random_text(n, 100)}"
        for n in (1, *range(1, 40))
    ]
    profiles = profile_documents(
        documents(spark, enumerate(texts)), Similarity()
    ).collect()
    first, second = (row for row in profiles if row.prefixes)
    assert {first.doc_id, second.doc_id} == {0, 1}
    assert len(set(map(frozenset, first.prefixes))) == len(PREFIX_ORDERINGS)


def test_shards_are_evenly_partitioned_and_profiling_uses_two_shuffles(spark):
    partition_ids_df = partition_shards_round_robin(
        spark.range(32).toDF("shard")
    ).select(F.spark_partition_id())
    assert Counter(
        partition_id for (partition_id,) in partition_ids_df.collect()
    ) == dict.fromkeys(range(8), 4)
    docs_df = create_small_df(
        spark, [(1, "a b"), (2, "a c")], "doc_id bigint, text string"
    )
    assert len(get_shuffle_partitionings(profile_documents(docs_df, Similarity()))) == 2


def test_key_counter_is_exact_and_stays_bounded_with_repeated_keys():
    rng = np.random.default_rng(0)
    counter = KeyCounter()
    expected = Counter()
    for _ in range(300):
        keys = np.append(rng.integers(0, 500, rng.integers(40)), 2**32 - 1).astype(
            np.uint32
        )
        counter.add(keys, np.full(len(keys), 1000, np.uint16))
        expected.update(keys.tolist())
        assert len(counter) <= 2 * len(expected)
    assert counter.totals_of(np.array(list(expected), np.uint32)).tolist() == [
        1000 * n for n in expected.values()
    ]


def test_prefixes_do_not_depend_on_arrow_batch_size(spark, configure):
    def collect_prefixes() -> dict:
        return dict(
            profile_documents(docs_df, Similarity())
            .select("doc_id", "prefixes")
            .collect()
        )

    docs_df = documents(spark, enumerate(make_near_duplicate_texts()))
    baseline = collect_prefixes()
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    assert collect_prefixes() == baseline and any(baseline.values())


@pytest.mark.parametrize("apart_in", [None, *range(len(PREFIX_ORDERINGS))])
def test_pair_is_verified_only_if_prefixes_overlap_in_every_ordering(apart_in):
    common_fields = {
        "probe": True,
        "target": True,
        "size": 2,
        "reach": 2,
        "shingles": [1, 2],
    }
    prefixes = [
        [[1]] * len(PREFIX_ORDERINGS),
        [[2 if order == apart_in else 1] for order in range(len(PREFIX_ORDERINGS))],
    ]
    table = pa.Table.from_pylist(
        [
            {"label": label, "prefixes": doc_prefixes, **common_fields}
            for label, doc_prefixes in enumerate(prefixes)
        ]
    )
    assert len(tiles.merge_labels(table, Similarity())) == (apart_in is None)


def test_connected_components_handles_long_chains_and_large_stars(spark):
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(1000, n) for n in range(1000, 1100)]
        + [(5000, 5000)]
    )
    actual = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint"), edges_per_task=70
    ).collect()
    components = {
        frozenset(row.node for row in actual if row.label == label)
        for label in {row.label for row in actual}
    }
    assert (
        components == {frozenset(range(201)), frozenset(range(1000, 1100))}
        and len(actual) == 301
    )


def test_near_duplicate_components_match_reference_sql(spark, medium_source):
    assert_matches_sql(
        near_copy_components(spark, medium_source),
        medium_source,
        plain_sql.NEAR_DUPLICATE_COMPONENTS,
    )
