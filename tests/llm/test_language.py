import random

import numpy as np
import pyarrow as pa
import pytest

from chatterlake.llm import queries
from chatterlake.llm.language import identify_language, train_language_model
from tests.llm.corpus import (
    documents,
    prose,
    random_words,
    table,
    with_clashing_columns,
)

# Synthetic languages. The first two share most of their syllables, so that single words are often ambiguous.
SYLLABLES = {
    "aa": "ba de fi go ku la me ni",
    "bb": "ba de fi go ku la pö rü",
    "cc": "да ро ви ку ле ми",
}


def make_labelled_df(spark, rows):
    return table(spark, {"text": pa.string(), "lang": pa.string()}, rows)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (prose(rng, 20, syllables=SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for _ in range(80)
    ]
    edge_case_rows = [(None, "aa"), ("", "dd"), ("ba de", None), rows[0]]
    return train_language_model(
        with_clashing_columns(make_labelled_df(spark, rows + edge_case_rows))
    )


def test_confidence_is_calibrated_and_accepted_predictions_have_high_precision(
    spark, model
):
    rng = random.Random(2)
    langs = rng.choices(list(SYLLABLES), k=3_000)
    rows = [
        (
            " ".join(
                random_words(rng, rng.choice([1, 2, 4, 10, 40, 200]), SYLLABLES[lang])
            ),
            lang,
        )
        for lang in langs
    ]
    predictions = identify_language(make_labelled_df(spark, rows), model).collect()
    correct, accepted = np.array(
        [(row.language == row.lang, row.accepted) for row in predictions]
    ).T
    assert np.mean([row.confidence for row in predictions]) == pytest.approx(
        correct.mean(), abs=0.03
    )
    assert (
        correct[accepted].mean() > 0.97 > correct[~accepted].mean()
        and 0.7 < accepted.mean() < 0.98
    )


def test_identify_language_handles_edge_case_texts(spark, model):
    long_mixed_text = "me ni " * 1_000 + "pö rü " * 300_000
    texts = [
        None,
        "",
        "12 + 34 🙂 ½",
        "ΚΑΛΗΜΕΡΑ κόσμε",
        "ДАРО вику леми",
        "ДАРО вику леми",
        long_mixed_text,
    ]
    result_df = identify_language(
        with_clashing_columns(documents(spark, [(None, text) for text in texts])), model
    )
    rows = result_df.select("language", "confidence", "accepted", "score").collect()
    assert rows[:3] == [("und", 0, False, "extra")] * 3
    assert rows[3].language in SYLLABLES and not rows[3].accepted
    assert rows[4] == rows[5] and rows[4].accepted
    assert [row.language for row in rows[4:]] == ["cc", "cc", "bb"]
    assert identify_language(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([("ba de", "aa")], ("aa", 1))]
)
def test_handles_insufficient_training_data(spark, rows, expected):
    row = identify_language(
        documents(spark, [(0, "fi go")]),
        train_language_model(make_labelled_df(spark, rows)),
    ).first()
    assert (row.language, row.confidence) == expected


def test_identifies_language_of_held_out_documents(spark, sample_inputs):
    labels_df = queries.read_table(spark, sample_inputs, "documents").select(
        "doc_id", "lang"
    )
    rows = (
        queries.languages(spark, sample_inputs)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert np.mean([row.lang_pred == row.lang and row.accepted for row in rows]) > 0.97
