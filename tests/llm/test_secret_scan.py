"""Tests for secret scanning. All credentials are randomly generated test data."""

import random
import re
import string

import pyarrow as pa
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from chatterlake.llm import queries
from chatterlake.llm.forest import train_forest
from chatterlake.llm.secret_examples import generate_synthetic_findings
from chatterlake.llm.secret_scan import (
    REDACTED,
    get_findings_for_review,
    scan_secrets,
    train_secret_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    prose,
    table,
    with_clashing_columns,
)

HEX = "0123456789abcdef"
BASE62 = string.ascii_letters + string.digits


def files(spark, rows):
    return table(spark, {"text": pa.string(), "source": pa.string()}, rows)


def random_string(rng: random.Random, alphabet: str, length: int) -> str:
    return "".join(rng.choices(alphabet, k=length))


@pytest.fixture(scope="module")
def model(spark):
    return train_secret_model(generate_synthetic_findings(spark))


def test_compiled_forest_matches_spark_ml_probabilities(spark):
    examples = spark.range(400, numPartitions=1).select(
        F.array(F.rand(1), F.rand(2), F.col("id") % 3.0).alias("features"),
        (F.rand(1) + F.rand(3) > 1).alias("label"),
    )
    vectors = examples.withColumns(
        {
            "vector": array_to_vector(F.col("features")),
            "label": F.col("label").cast("int"),
        }
    )
    ml_model = RandomForestClassifier(
        featuresCol="vector", numTrees=5, maxDepth=4, seed=0
    ).fit(vectors)
    probability_expr = train_forest(examples, trees=5, depth=4).probability(
        F.col("features")
    )
    rows = vectors.select("vector", probability_expr).collect()
    assert [actual for _, actual in rows] == pytest.approx(
        [ml_model.predictProbability(vector)[1] for vector, _ in rows]
    )


def test_redacts_unseen_secrets_but_not_benign_lookalikes(spark, model):
    rng, cases = random.Random(1), []
    for _ in range(40):
        pem_template = "-----{0} RSA {1}-----\n{2}\n-----{3} RSA {1}-----"
        secrets = [
            ('auth_token = "{}"', random_string(rng, HEX, 40)),
            ("SECRET: '{}'!!", random_string(rng, HEX, 32).upper()),
            ("Authorization: Bearer {}", random_string(rng, BASE62, 44)),
            (
                "use {} to log in",
                "AKIA" + random_string(rng, string.ascii_uppercase + "234567", 16),
            ),
            ("{}", "ghp_" + random_string(rng, BASE62, 36)),
            ("mysql://root:{}@localhost/shop", random_string(rng, BASE62, 14)),
            ('{{"password": "{}"}}', random_string(rng, BASE62, 10) + "7!"),
            (
                "{}",
                pem_template.format(
                    "BEGIN",
                    "PRIVATE KEY",
                    random_string(rng, BASE62 + "+/", 900),
                    "END",
                ),
            ),
        ]
        benign_texts = [
            f"fixed in commit {random_string(rng, HEX, 40)}",
            f"sha256: {random_string(rng, HEX, 64)}",
            f"order {random_string(rng, string.digits, 16)}",
            f"https://example.com/d/{random_string(rng, BASE62, 28)}",
            "api_key = 'your_api_key_here' token=xxxxxxxxxxxxxxxxxxxx password: ${DATABASE_PASSWORD}",
            "AbstractRequestHandlerFactory Donaudampfschifffahrtsgesellschaft",
            f'token = "{REDACTED}"',
        ]
        prefix = prose(rng, 2)
        cases += [
            [f"{prefix} {template.format(value)} de." for value in (secret, REDACTED)]
            for template, secret in secrets
        ]
        cases += [(f"{prefix} {text} de.",) * 2 for text in benign_texts]
    rows = scan_secrets(
        files(spark, [(text, "crawl") for text, _ in cases]), model
    ).collect()
    mismatches = [
        row.redacted
        for row, (_, expected) in zip(rows, cases)
        if row.redacted != expected
    ]
    assert len(mismatches) <= 0.01 * len(cases), mismatches


def test_handles_edge_cases_and_reports_finding_offsets(spark, model):
    secret = random_string(random.Random(2), HEX, 40)
    multi_secret_text = f'Ünï 🙂 token = "{secret}" and commit {secret}\n' * 500
    texts = [
        *EDGE_CASE_TEXTS,
        multi_secret_text,
        multi_secret_text,
        "ba " * 500_000 + f"key={secret}",
        "x" * 200_000,
    ]
    rows = scan_secrets(
        with_clashing_columns(files(spark, [(text, None) for text in texts])), model
    ).collect()
    assert [(row.findings, row.redacted) for row in rows[: len(EDGE_CASE_TEXTS)]] == [
        ([], text) for text in EDGE_CASE_TEXTS
    ]
    first_row, duplicate_row, long_row, single_word_row = rows[len(EDGE_CASE_TEXTS) :]
    assert first_row == duplicate_row and first_row["score"] == "extra"
    assert [finding[:2] for finding in first_row.findings] == [
        (match.start(), 40) for match in re.finditer(secret, multi_secret_text)
    ]
    assert first_row.redacted == multi_secret_text.replace(
        f'"{secret}"', f'"{REDACTED}"'
    )
    assert (
        long_row.redacted.endswith(f"ba key={REDACTED}")
        and single_word_row.redacted == single_word_row.text
    )
    assert scan_secrets(files(spark, []), model).collect() == []


def test_model_learns_path_features_from_reviewed_findings(spark, model):
    rng = random.Random(3)
    corpus = files(
        spark,
        [
            (f"é token={random_string(rng, HEX, 40)} end", path)
            for path in ["tests/a.py", "src/a.py"] * 30
        ],
    )
    findings = get_findings_for_review(scan_secrets(corpus, model))
    assert findings.select("before", "after", "is_secret").distinct().collect() == [
        ("é token=", " end", True)
    ]
    retrained_model = train_secret_model(
        findings.withColumn("is_secret", F.col("path").startswith("src"))
    )
    assert [
        REDACTED in row.redacted
        for row in scan_secrets(corpus, retrained_model).collect()
    ] == [False, True] * 30
    with pytest.raises(ValueError, match="no labelled"):
        train_secret_model(findings.withColumn("is_secret", F.lit(None)))


def test_query_redacts_only_tokens_without_python_udfs(spark, large_inputs):
    result = queries.secrets(spark, large_inputs)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result))
    rows = result.join(
        queries.read_table(spark, large_inputs, "documents"), "doc_id"
    ).collect()
    expected_rows = [
        re.subn(r'(?i)(?<=token = ")[0-9a-f]{40}', REDACTED, row.text) for row in rows
    ]
    assert [
        row.doc_id
        for row, expected in zip(rows, expected_rows)
        if (row.redacted, row.n_secrets) != expected
    ] == []
    assert any(row.n_secrets for row in rows)
