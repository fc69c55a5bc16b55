"""Tests for the corpus pipeline. All text, including the insult and the credential, is synthetic."""

import random
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from chatterlake.llm.queries import default_tokenizer_file, read_table
from chatterlake.sources.inputs import get_input_location
from chatterlake.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table, with_clashing_columns

DOCUMENT_SCHEMA = {
    "doc_id": pa.int64(),
    **dict.fromkeys(("text", "lang", "source"), pa.string()),
    "n_chars": pa.int64(),
}


@pytest.fixture
def write_inputs(spark, tmp_path):
    def write(
        texts: list[tuple], labels: list[tuple], benchmark_items: list[tuple]
    ) -> str:
        rows = [
            (doc_id, text, None, None, len(text) if text else None)
            for doc_id, text in texts
        ]
        tables = {
            "documents": with_clashing_columns(table(spark, DOCUMENT_SCHEMA, rows)),
            "labels": table(spark, {"doc_id": pa.int64(), "toxic": pa.int32()}, labels),
            "benchmark": table(
                spark, {"item_id": pa.int64(), "text": pa.string()}, benchmark_items
            ),
        }
        for name, df in tables.items():
            df.write.parquet(get_input_location(str(tmp_path), name))
        return str(tmp_path)

    return write


def test_each_stage_affects_only_its_target_documents(spark, write_inputs):
    rng = random.Random(1)
    benchmark_text = prose(rng, 4)
    secret = "".join(rng.choices("0123456789abcdef", k=40))
    texts = dict(
        enumerate(
            [*(prose(rng, 20) for _ in range(100)), *EDGE_CASE_TEXTS, prose(rng, 600)]
        )
    )
    texts |= {
        200 + i: f"{prose(rng, 10)} Ba grobnik de. {prose(rng, 10)}" for i in range(15)
    }
    texts |= {
        300: texts[0],
        301: texts[1] + " Ba de.",
        400: f"{prose(rng, 20)} {benchmark_text.upper()}",
    }
    texts |= {500: f'{prose(rng, 20)} token = "{secret}"', None: prose(rng, 3)}
    labels = [(i, 0) for i in range(80)] + [(200 + i, 1) for i in range(12)]
    data_dir = write_inputs(
        [*texts.items(), (2, texts[2])], labels, [(0, benchmark_text)]
    )

    docs = read_table(spark, data_dir, "documents")
    input_dtypes, dropped_ids = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, materialize(stage(spark, docs, data_dir))
        dropped_ids[name] = sorted(
            row.doc_id
            for row in before.select("doc_id")
            .exceptAll(docs.select("doc_id"))
            .collect()
        )
        assert docs.dtypes == input_dtypes
    assert dropped_ids == {
        "toxicity": list(range(200, 215)),
        "near_duplicates": [2, 300, 301],
        "decontamination": [400],
        "secrets": [],
    }

    texts[500] = texts[500].replace(secret, "[REDACTED]")
    pieces = (
        corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).sort("piece").collect()
    )
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    for row in docs.collect():
        assert (row.text, row.n_chars or 0) == (
            texts[row.doc_id],
            len(texts[row.doc_id] or ""),
        )
        ids = np.frombuffer(
            b"".join(piece.ids for piece in pieces if piece.doc_id == row.doc_id), "<u4"
        ).tolist()
        assert tokenizer.decode(ids[:-1]) == (row.text or "") and ids[-1] == 0


def test_empty_tables_pass_through_all_stages(spark, write_inputs):
    assert corpus_pipeline.run(spark, write_inputs([], [], [])).collect() == []


def test_failed_run_resumes_after_last_completed_stage(
    spark, write_inputs, tmp_path, monkeypatch
):
    data_dir = write_inputs([(0, "ba"), (1, "de"), (2, "fi")], [], [])
    stages_dir = str(tmp_path / "stages")
    started_stages = []

    def run_with_filters(**conditions: str) -> list[int]:
        def run_stage(name, spark, docs, data_dir):
            started_stages.append(name)
            return docs.filter(conditions[name])

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, partial(run_stage, name)) for name in conditions],
        )
        return [
            row.doc_id
            for row in corpus_pipeline.run(spark, data_dir, stages_dir).collect()
        ]

    with pytest.raises(Exception, match="stopped by the test"):
        run_with_filters(
            first="doc_id > 0",
            second="assert_true(doc_id < 2, 'stopped by the test') IS NULL",
        )
    assert run_with_filters(first="doc_id > 0", second="doc_id < 2") == [1]
    assert started_stages == ["first", "second", "second"]
