import random

import numpy as np
import pytest

from tallyard.llm.ftrl import Ftrl
from tallyard.llm.queries import toxicity_scores
from tallyard.llm.toxicity import score_toxicity, train_toxicity
from tallyard.operators.frames import create_small_df
from tests.compare import compute_roc_auc
from tests.llm.texts import documents, make_random_text

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on two synthetic toxic patterns: a unigram and an ordered skip-gram of two benign words."""
    rng, rows = random.Random(1), []
    for n in range(600):
        gap_word = make_random_text(5000 + n, 1)
        phrase = (
            rng.choice(["you Grubnik!", f"go {gap_word} away"])
            if n % 3 == 0
            else f"you away {gap_word} go"
        )
        rows.append(
            (n, f"{make_random_text(n, 20)} {phrase} {make_random_text(1000 + n, 20)}")
        )
    labels = [(n, int(n % 3 == 0)) for n in range(600)] + [
        (0, 1),
        (700, None),
        (None, 1),
        (701, 1),
        (702, 0),
    ]
    docs_df = documents(spark, [*rows, rows[0], (700, "x"), (702, None), (None, "y")])
    return train_toxicity(
        docs_df, create_small_df(spark, labels, LABELS_SCHEMA), rows_per_class=300
    )


def test_ftrl_update_matches_published_formula():
    ftrl = Ftrl(alpha=0.5, beta=1, l1=0.6, l2=0)
    state = np.zeros((2, 3))
    ftrl.learn(state, np.array([0, 1]), np.array([2.0, 1.0]), label=1, importance=1)
    assert state.tolist() == [[-1, -0.5, 0], [1, 0.25, 0]]
    assert ftrl.weights(*state) == pytest.approx([0.1, 0, 0])


def test_detects_toxic_unigrams_and_skip_grams_at_any_position(spark, model):
    long_text = make_random_text(9999, 300_000)
    toxic_texts = ["GRUBNIK", "please go far away", f"{long_text} grubnik"]
    clean_texts = [None, "", "away far go", "you", long_text]
    rows = [(1, text) for text in toxic_texts] + [
        (None, text) for text in clean_texts * 2
    ]
    scored_rows = score_toxicity(documents(spark, rows), model).drop("text").collect()
    assert len(scored_rows) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.doc_id == 1)
        for row in scored_rows
    )


def test_model_weights_are_sparse(model):
    assert 2 <= len(model.features) < 20


def test_empty_model_predicts_non_toxic(spark):
    empty_model = train_toxicity(
        documents(spark, []), create_small_df(spark, [], LABELS_SCHEMA)
    )
    assert score_toxicity(documents(spark, [(1, "a")]), empty_model).select(
        "score", "predicted"
    ).collect() == [(0.5, 0)]
    assert score_toxicity(documents(spark, []), empty_model).collect() == []


def test_toxicity_scores_are_accurate_on_held_out_documents(spark, medium_source):
    labels_df = spark.read.parquet(f"{medium_source}/labels.parquet")
    held_out_pdf = (
        toxicity_scores(spark, medium_source)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    positive_rates = held_out_pdf.groupby("toxic").predicted.mean()
    assert (
        compute_roc_auc(held_out_pdf.toxic, held_out_pdf.score) > 0.9
        and positive_rates[1] > 0.7
        and positive_rates[0] < 0.03
    )
