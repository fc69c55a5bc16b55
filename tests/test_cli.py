"""End-to-end CLI tests covering the lifecycle of a small warehouse."""

import json

import pytest

from chatterlake.cli import main
from tests.building import (
    batch,
    comment,
    day,
    post,
    staged,
    values,
    write_file,
    write_inputs,
)


def test_warehouse_lifecycle_from_ingest_to_dashboard(spark, tmp_path, capsys):
    payloads = {
        "posts": [post("p", stats={"diggCount": 1})],
        "comments": [comment("1", "good day")],
    }
    document = {
        field: [json.loads(row["raw_payload"]) for row in rows]
        for field, rows in payloads.items()
    }
    inputs = {
        "scrape_batches": [batch(5, document)],
        "staged_events": staged(
            comment("2", "late but good", 1), post("p", 9, stats={"diggCount": 8})
        ),
        "sentiment_lexicon": [{"term": "good", "weight": 2.0}],
        "api_responses": [
            dict(
                response_id=1,
                scrape_id=1,
                platform="tiktok",
                target_account="ann",
                fetched_at=day(6),
            )
            | dict(endpoint="posts", page_no=1, response_json='[{"id": "q"}]')
        ],
        "stop_words": [],
        "comment_labels": [
            {"platform": "tiktok", "comment_id": cid, "human_label": "negative"}
            for cid in "12"
        ],
        "dashboard_filters": [{"filter_id": 1, "date_preset": "All Time"}],
    }
    for name, rows in inputs.items():
        write_file(tmp_path / "in" / f"{name}.parquet", name, rows)

    def run(*command: str) -> str:
        main(
            [
                *command,
                "--input",
                str(tmp_path / "in"),
                "--warehouse",
                str(tmp_path / "w"),
                "--environment",
                "cli",
            ]
        )
        return capsys.readouterr().out

    def read_labels() -> list[tuple]:
        return values(spark.table("gold_cli.fct_social_comments"), "sentiment_label")

    assert "fct_comment_sentiment_summary" in run("ingest")
    assert run("merge") == "1 events inserted\n"
    run("refresh")
    assert read_labels() == [(None,), ("positive",)]
    assert "late_comments" in run("backlog")
    run("train", "--output", str(tmp_path / "model"))
    run("backfill", "--model", str(tmp_path / "model"))
    run("refresh", "--calendar", "2024-06-01", "2024-07-01")
    assert read_labels() == [("negative",), ("positive",)]
    assert spark.table("gold_cli.dim_date").count() == 30
    assert "updated" in run("counters")
    assert values(spark.table("gold_cli.fct_social_posts"), "like_count") == [(8,)]
    assert "comment_parent" in run("check", "--strict")
    run("dashboard", "--output", str(tmp_path / "out"))
    assert values(
        spark.read.parquet(str(tmp_path / "out/kpi_cards/000000001-snapshot")),
        "total_likes",
    ) == [(8,)]
    assert "total_likes" in run("query", "account_scorecard")
    assert "|          8|" in run(
        "report", "kpi_cards", "--start", "2024-06-01", "--accounts", "ann", "bob"
    )
    assert "8" not in run("report", "kpi_cards", "--platforms", "instagram")
    run("rescore", "--change", "lexicon")
    assert read_labels() == [("positive",), ("positive",)]
    run("ingest", "--table", "api_responses")
    assert spark.table("gold_cli.fct_social_posts").count() == 2
    run("score")
    run("stream", "bursts")
    assert values(
        spark.read.parquet(str(tmp_path / "w/gold_cli/comment_bursts/*")),
        "comment_count",
    ) == [(2,)]
    assert "gold_cli/dim_users/000000001-snapshot" in run("expired")


@pytest.mark.parametrize(
    ("command", "data_dir"), [("ingest", "mistyped"), ("backlog", "in")]
)
def test_invalid_directory_does_not_create_warehouse(
    spark, tmp_path, command, data_dir
):
    write_inputs(tmp_path / "in", {})
    with pytest.raises(SystemExit, match=f"chatterlake {command}: "):
        main(
            [
                command,
                "--input",
                str(tmp_path / data_dir),
                "--warehouse",
                str(tmp_path / "w"),
            ]
        )
    assert not (tmp_path / "w").exists()


def test_queries_are_listed_and_run_by_name(spark, tmp_path, capsys):
    main(["list"])
    listing = capsys.readouterr().out
    assert "word_cloud: The hundred" in listing and "None" not in listing
    data_dir = write_inputs(tmp_path / "in", {"raw_social_events": [post("p")]})
    main(
        [
            "query",
            "stg_tiktok_posts",
            "--input",
            data_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert values(spark.read.parquet(str(tmp_path / "out")), "post_id") == [("p",)]
