import pytest

from repolink.llm import language, queries
from repolink.llm.language import LanguageIdentifier
from tests.llm.rows import EDGE_CASE_DOCUMENTS, documents
from tests.support import assert_rows

ENGLISH_TEXT = (
    "the house stands near the river and the children play with their friends"
)
RUSSIAN_TEXT = "дом стоит около реки и дети играют со своими друзьями"


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (1, ENGLISH_TEXT, "en"),
        (1, ENGLISH_TEXT, "en"),
        (None, RUSSIAN_TEXT, "ru"),
    ]
    rows += [(3, "words of no language", None), (4, None, "xx"), (5, "12 34", "yy")]
    return language.train_dictionaries(documents(spark, rows))


def test_held_out_accuracy(spark, sample, corpus):
    predictions_df = queries.language_predictions(spark, sample).join(
        corpus["documents"], "doc_id"
    )
    predictions = predictions_df.drop("text").toPandas()
    assert len(predictions) == 1000 and predictions.score.between(0, 1).all()
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.98
    assert predictions.rejected.mean() < 0.01


def test_training_skips_languages_without_words(dictionaries):
    assert list(dictionaries) == ["en", "ru"]
    assert sorted(dictionaries["en"].decode().split()) == sorted(
        set(ENGLISH_TEXT.split())
    )


def test_dictionary_respects_size_limit_and_ends_with_most_frequent_word(spark):
    docs_df = documents(
        spark, [(n, f"common w{chr(0x4E00 + n)}", "xx") for n in range(300)]
    )
    dictionary = language.train_dictionaries(docs_df, dictionary_bytes=100)["xx"]
    assert 90 < len(dictionary) <= 100 and dictionary.endswith(b" common ")


def test_training_does_not_limit_number_of_languages(spark):
    docs_df = documents(spark, [(n, "word", f"language {n}") for n in range(1001)])
    assert len(language.train_dictionaries(docs_df)) == 1001


def test_prediction_uses_full_text(dictionaries):
    predict = LanguageIdentifier(dictionaries).guess
    assert predict(f"{ENGLISH_TEXT} " * 5000 + f"{RUSSIAN_TEXT} " * 20_000)[::2] == (
        "ru",
        False,
    )
    assert predict("THE CHILDREN!!! 123")[::2] == ("en", False)


def test_low_margin_prediction_is_rejected_but_keeps_language(dictionaries):
    assert LanguageIdentifier(dictionaries).guess("日本語") == ("en", 0.0, True)
    assert LanguageIdentifier(dictionaries, min_margin=0.99).guess(RUSSIAN_TEXT)[
        ::2
    ] == ("ru", True)


def test_prediction_with_zero_or_one_dictionary(dictionaries):
    assert LanguageIdentifier({"en": dictionaries["en"]}).guess(RUSSIAN_TEXT) == (
        "en",
        1.0,
        False,
    )
    assert LanguageIdentifier({}).guess(ENGLISH_TEXT) == ("und", 0.0, False)
    assert LanguageIdentifier({}).guess("42") == ("und", 0.0, True)


def test_handles_edge_case_rows(spark, dictionaries):
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_DOCUMENTS,
            (10, "1 + 2 = ½"),
            (11, RUSSIAN_TEXT),
            (11, RUSSIAN_TEXT),
        ],
    )
    predictions_df = language.identify_languages(docs_df, dictionaries)
    assert predictions_df.count() == docs_df.count()
    undetermined = [(doc_id, 0.0, True) for doc_id in (1, 2, 3, None, 10)]
    assert_rows(
        predictions_df.where("lang_pred = 'und'"),
        undetermined,
        "doc_id",
        "score",
        "rejected",
    )
    identified_df = language.drop_unidentified(docs_df, dictionaries)
    assert identified_df.columns == docs_df.columns
    assert_rows(
        identified_df.where("doc_id IN (1, 2, 10, 11)"),
        [(11, "own")] * 2,
        "doc_id",
        "rejected",
    )


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert language.train_dictionaries(docs_df) == {}
    assert language.identify_languages(docs_df, {}).isEmpty()
