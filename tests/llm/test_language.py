from tallyard.llm.language import identify_languages, train_language_model
from tallyard.llm.queries import language_predictions, load_documents
from tests.llm.texts import documents
from tests.plan_checks import get_shuffle_partitionings

SCHEMA = "doc_id bigint, text string, lang string"
ENGLISH = "The weather was cold this morning, so the children stayed inside and read their books by the window."
GERMAN = "Das Wetter war heute Morgen kalt, deshalb blieben die Kinder drinnen und lasen ihre Bücher am Fenster."
LABELLED = [(1, ENGLISH, "en"), (1, ENGLISH, "en"), (2, GERMAN, "de")]
LABELLED += [(3, "123", "xx"), (4, None, "yy"), (5, "a", None)]


def predict_languages(spark, model, texts: list) -> list[tuple]:
    predictions = sorted(
        identify_languages(documents(spark, enumerate(texts)), model)
        .drop("text")
        .collect()
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    return [(row.lang_pred, row.rejected) for row in predictions]


def test_predicts_by_smallest_compressed_size_and_rejects_low_margins(spark):
    model = train_language_model(documents(spark, LABELLED, SCHEMA))
    assert list(model.dictionaries) == ["de", "en"]
    cases = {
        "THE CHILDREN!!! read... 42 books": ("en", False),
        "die Kinder lasen": ("de", False),
        GERMAN * 200 + ENGLISH * 30_000: ("en", False),
        "Ελληνικά": ("de", True),
        None: ("und", True),
        "": ("und", True),
        "12 + 3 \u0301": ("und", True),
    }
    assert predict_languages(spark, model, list(cases)) == list(cases.values())
    assert (
        identify_languages(documents(spark, [(None, ENGLISH)] * 2), model)
        .where("lang_pred = 'en'")
        .count()
        == 2
    )


def test_single_language_and_empty_models(spark):
    english_model = train_language_model(documents(spark, LABELLED[:1], SCHEMA))
    assert predict_languages(
        spark, english_model, ["the cold weather", "Ελληνικά"]
    ) == [("en", False), ("en", True)]
    empty_model = train_language_model(documents(spark, [], SCHEMA))
    assert predict_languages(spark, empty_model, [ENGLISH]) == [("und", True)]
    assert predict_languages(spark, english_model, []) == []


def test_dictionary_excludes_foreign_language_boilerplate(spark):
    unique_texts = [
        " ".join(f"wort{first}{second}" for second in "abcdefgh" * 8)
        for first in "abcdefgh"
    ]
    rows = [(n, f"{text} {ENGLISH * 3}", "de") for n, text in enumerate(unique_texts)]
    dictionary = train_language_model(
        documents(spark, rows, SCHEMA), dictionary_bytes=1500
    ).dictionaries["de"]
    assert (
        len(dictionary) == 1500
        and {word[:1] for word in dictionary.split()} == {b"w"}
        and b"weather" not in dictionary
    )


def test_dictionaries_are_bounded_and_do_not_depend_on_partitioning(
    spark, small_source
):
    docs_df = load_documents(spark, small_source)
    baseline, repartitioned = (
        train_language_model(df, 10, 2000).dictionaries
        for df in (docs_df, docs_df.repartition(5))
    )
    assert baseline == repartitioned and {
        len(dictionary) for dictionary in baseline.values()
    } == {2000}


def test_language_predictions_are_accurate_on_held_out_documents(spark, medium_source):
    predictions_df = language_predictions(spark, medium_source)
    assert not get_shuffle_partitionings(predictions_df)
    held_out_pdf = (
        predictions_df.where("held_out")
        .join(load_documents(spark, medium_source), "doc_id")
        .toPandas()
    )
    assert (
        held_out_pdf.lang == held_out_pdf.lang_pred
    ).mean() > 0.98 and held_out_pdf.rejected.mean() < 0.02
