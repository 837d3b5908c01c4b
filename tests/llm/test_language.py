"""Tests for language identification using synthetic languages."""

import random

import pytest

from celltrail.llm.language import identify_languages, train_language_model
from celltrail.operators.frames import literal_frame
from tests.llm.corpus import assert_clashing_columns_survive, with_clashing_columns

SCHEMA = "lang string, text string"
# Language "bb" is written in both Latin and Cyrillic scripts.
SYLLABLES = [
    ("aa", "ta ti ka ko na mu ra shi"),
    ("bb", "tor ste kra ni vo je na sk"),
    ("bb", "тор сте кра ни во је на ск"),
    ("cc", "ter sta ké ni eau lle na ou"),
]


def make_text(rng, syllables, word_count):
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(word_count)
    )


def make_examples(rng, count):
    return [
        (lang, make_text(rng, syllables, rng.randint(8, 200)))
        for lang, syllables in SYLLABLES * count
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_examples(random.Random(0), 80)
    edge_case_rows = [
        (None, "unlabelled text"),
        ("dd", None),
        ("dd", "123"),
        *[rows[0]] * 500,
    ]
    return train_language_model(
        literal_frame(spark, rows + edge_case_rows, SCHEMA), sample_per_language=60
    )


def test_predicts_language_of_held_out_texts(model):
    held_out = make_examples(random.Random(1), 50)
    predictions = [model.predict(text.upper().encode()) for _, text in held_out]
    assert [language.name for language in model.languages] == ["aa", "bb", "cc"]
    assert [lang for lang, *_ in predictions] == [lang for lang, _ in held_out]
    assert not any(rejected for *_, rejected in predictions)


@pytest.mark.parametrize("syllables", ["αλ φα βη τα γα μμα δε", "zy qu wh bl ph gh dg"])
@pytest.mark.parametrize("words", [10, 300])
def test_rejects_unknown_language(model, syllables, words):
    lang, _, _, rejected = model.predict(
        make_text(random.Random(2), syllables, words).encode()
    )
    assert rejected and lang != "und"


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(3)
    mostly_cc = f"{make_text(rng, SYLLABLES[0][1], 100)} {make_text(rng, SYLLABLES[3][1], 100_000)}"
    texts = [None, "", "12 + 3 😀 ²", mostly_cc, "語", "語"]
    docs_df = with_clashing_columns(
        literal_frame(spark, [("zz", text) for text in texts], SCHEMA), "score"
    )
    rows = identify_languages(docs_df, model).collect()
    assert [(row.lang_pred, row.score, row.rejected) for row in rows[:3]] == [
        ("und", 0, True)
    ] * 3
    assert rows[3].lang_pred == "cc"
    assert rows[4] == rows[5] and rows[4].lang_pred != "und"
    assert all(0 <= row.margin <= row.score <= 1 for row in rows)
    assert_clashing_columns_survive(rows)


@pytest.mark.parametrize(("rows", "expected"), [([], "und"), ([("aa", "x")], "aa")])
def test_trains_on_empty_or_single_document_corpus(spark, rows, expected):
    docs_df = literal_frame(spark, rows, SCHEMA)
    model = train_language_model(docs_df)
    assert model.predict(b"text")[0] == expected
    assert identify_languages(docs_df, model).count() == len(rows)
