import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chatterlake.llm import queries
from chatterlake.llm.sampling import draw_sample, text_reference
from chatterlake.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    with_clashing_columns,
)

# Made-up words that stand in for real insults.
INSULTS = ("grobnik", "zwerglump", "snarfhead")


def labels(spark, rows):
    return table(spark, {"doc_id": pa.int64(), "toxic": pa.int32()}, rows)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    injected_sentences = [
        f"Ba {rng.choice(INSULTS)} de!" if doc_id % 8 == 0 else "Ba de!"
        for doc_id in range(400)
    ]
    texts = [
        f"{prose(rng, rng.randint(1, 15))} {sentence} {prose(rng, rng.randint(1, 15))}"
        for sentence in injected_sentences
    ]
    label_rows = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(400)]
    edge_case_labels = [(0, 1), (1, None), (None, 1), (400, 1), (401, 0), (999, 1)]
    corpus = with_clashing_columns(documents(spark, enumerate(texts + EDGE_CASE_TEXTS)))
    return train_toxicity(corpus, labels(spark, label_rows + edge_case_labels))


def test_model_learns_toxic_sentences_from_document_labels(spark, model):
    prefix = f"Ünï 🙂 ba.\n{prose(random.Random(2), 50)}"
    texts = [f"{prefix} Fi “ZWERGLUMP” go?! Ku la.", f"{prefix} Fi go?! Ku la."]
    toxic, clean = (
        score_toxicity(documents(spark, enumerate(texts)), model)
        .sort("doc_id")
        .collect()
    )
    assert toxic.score > 0.8 and clean.score < 0.1
    assert [(span.start, span.sentence) for span in toxic.offending] == [
        (len(prefix), " Fi “ZWERGLUMP” go?!")
    ]
    assert clean.offending == []


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    row = score_toxicity(
        documents(spark, [(0, "Ba de. Grobnik! Fi go")]), model, sentence_threshold=0
    ).first()
    assert len(row.offending) == 3
    assert row.score == pytest.approx(
        1 - math.prod(1 - sentence.score for sentence in row.offending)
    )


def test_document_length_does_not_inflate_score(spark, model):
    long_text = "Ba de. " * 300_000
    scored = score_toxicity(
        documents(spark, [(0, long_text), (1, f"{long_text}Grobnik!")]), model
    )
    clean, toxic = scored.drop("text").sort("doc_id").collect()
    assert clean.score == 0 and toxic.score > 0.8
    assert [span.sentence for span in toxic.offending] == [" Grobnik!"]


def test_scores_all_edge_case_rows(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "grobnik"),
        (9, "ba " * 700_000 + "grobnik"),
        (9, "grobnik"),
        (9, "grobnik"),
    ]
    scored = (
        score_toxicity(with_clashing_columns(documents(spark, rows)), model)
        .drop("text")
        .collect()
    )
    assert [row.score for row in scored[:3]] == [0, 0, 0]
    assert [row.score > 0.5 for row in scored] == [False] * len(EDGE_CASE_TEXTS) + [
        True
    ] * 4
    assert {row["label"] for row in scored} == {"extra"}


@pytest.mark.parametrize("verdicts", [[], [(0, 0)], [(0, 1)]])
def test_scores_are_zero_when_training_data_lacks_a_class(spark, verdicts):
    corpus = documents(spark, [(0, "grobnik"), (1, None)])
    degenerate_model = train_toxicity(corpus, labels(spark, verdicts))
    assert [
        row.score for row in score_toxicity(corpus, degenerate_model).collect()
    ] == [0, 0]
    assert score_toxicity(documents(spark, []), degenerate_model).collect() == []


def test_duplicate_documents_and_labels_do_not_cause_join_fanout(spark):
    corpus = documents(spark, [(0, "ba de")] * 100_000)
    labels_df = labels(spark, [(0, 0)] * 100_000)
    assert len(train_toxicity(corpus, labels_df).features) == 0


def test_sample_is_bounded_stratified_and_weighted(spark):
    corpus = documents(
        spark, [(doc_id, f"{min(doc_id, 2_000):010}") for doc_id in range(3_000)]
    )
    labelled = corpus.select(
        text_reference("text"), (F.col("doc_id") < 20).alias("label")
    )
    sample = draw_sample(corpus, "text", labelled, max_rows=200, max_bytes=1_000)
    assert len(set(sample.texts.to_pylist())) == len(sample.texts) == 100
    assert sample.labels.sum() == 20 and sample.weights.sum() == pytest.approx(2_001)


def test_precision_and_recall_on_held_out_documents(spark, large_inputs):
    result = queries.toxicity(spark, large_inputs).join(
        queries.read_table(spark, large_inputs, "labels"), "doc_id"
    )
    rows = result.filter("held_out").collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives >= 0.85 * sum(
        row.toxic for row in rows
    ) and true_positives >= 0.9 * sum(row.predicted for row in rows)
