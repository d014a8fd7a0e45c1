from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tallyard.llm.mixing import (
    Level,
    Recipe,
    allocate_leaf_budgets,
    mix_sources,
    word_count,
)
from tallyard.llm.queries import source_mixture
from tallyard.operators.frames import create_small_df
from tests.llm.compare import assert_native_plan
from tests.llm.texts import documents, make_random_text

SCHEMA = "doc_id bigint, text string, lang string, source string"
SUPPLIES = {
    "web en a": 100,
    "web en b": 5000,
    "web de c": 300,
    "books en d": 9000,
    "spam en e": 700,
}


@pytest.mark.parametrize(
    "total, expected",
    [
        (1200, {"a": 100, "b": 500, "c": 300, "d": 300}),
        (4000, {"a": 100, "b": 2600, "c": 300, "d": 1000}),
        (8001, {"a": 100, "b": 5000, "c": 300, "d": 2601}),
        (99_999, {"a": 100, "b": 5000, "c": 300, "d": 9000}),
    ],
    ids=[
        "a source is short",
        "a language is short",
        "a domain is short",
        "all are short",
    ],
)
def test_reallocates_unmet_budget_to_siblings_before_ancestors(spark, total, expected):
    levels = (
        Level("domain", {"web": 3, "spam": 0}),
        Level("lang", F.when(F.col("lang") == "en", 2)),
        Level("source"),
    )
    rows = [(path.split(), supply) for path, supply in SUPPLIES.items()]
    leaves_df = create_small_df(spark, rows, "path array<string>, supply bigint")
    assert {
        row.path[-1]: row.budget
        for row in allocate_leaf_budgets(leaves_df, Recipe(levels, total)).collect()
    } == expected


def test_samples_each_leaf_in_seeded_epochs_until_budget_is_met(spark):
    rows = [
        (n, make_random_text(n, 1 + n % 17), "en", "small" if n % 10 == 0 else "large")
        for n in range(400)
    ]
    docs_df = documents(spark, rows, SCHEMA)
    recipe = Recipe(
        [Level("lang"), Level("source")], total_tokens=1800, max_epochs=3, seed=7
    )
    draws = F.array(
        *(
            recipe.draw(F.xxhash64("doc_id", "text"), F.lit(epoch).cast("bigint"))
            for epoch in range(3)
        )
    )
    candidates = docs_df.select(
        "doc_id", "source", word_count().alias("cost"), draws.alias("draws")
    ).collect()

    expected, tokens_by_source = set(), Counter()
    for epoch in range(3):
        for row in sorted(candidates, key=lambda row: row.draws[epoch]):
            if tokens_by_source[row.source] < 900:
                expected.add((row.doc_id, epoch))
                tokens_by_source[row.source] += row.cost
    assert {epoch for _, epoch in expected} == {0, 1, 2}

    mixed_df = mix_sources(docs_df.repartition(5), recipe)
    assert sorted((row.doc_id, row.epoch) for row in mixed_df.collect()) == sorted(
        expected
    )
    assert mixed_df.columns == [*docs_df.columns, "epoch"]
    assert_native_plan(mixed_df)
    assert {
        (row.doc_id, row.epoch)
        for row in mix_sources(docs_df, replace(recipe, seed=8)).collect()
    } != expected


def test_mix_sources_handles_edge_case_rows(spark):
    rows = [
        (1, None, None, None),
        (2, "a b", None, None),
        (None, make_random_text(1, 200_000), "en", None),
    ]
    rows += [(3, "c", "en", "x"), (3, "c", "en", "x"), (4, "", "en", "without tokens")]
    recipe = Recipe([Level("lang"), Level("source")])
    mixed_df = mix_sources(documents(spark, rows, SCHEMA), recipe)
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        [1, 2, None, 3, 3]
    )
    assert mix_sources(documents(spark, [], SCHEMA), recipe).collect() == []


def test_source_mixture_approximates_domain_weights(spark, medium_source):
    tokens_by_domain = dict(
        source_mixture(spark, medium_source).groupBy("domain").sum("n_tokens").collect()
    )
    shares = {
        domain: n / sum(tokens_by_domain.values())
        for domain, n in tokens_by_domain.items()
    }
    assert shares == pytest.approx(
        {"web": 0.45, "science": 0.25, "books": 0.2, "forums": 0.1}, abs=0.03
    )
