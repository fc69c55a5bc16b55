"""Run the jobs from the command line. See the README for the input tables and examples."""

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chatterlake.catalog import discover_queries, reads_warehouse
from chatterlake.dashboard.filters import DATE_PRESETS, FilterSelection
from chatterlake.ingestion.bronze import EVENTS, open_warehouse, read_bronze
from chatterlake.ingestion.responses import build_scrape_batches
from chatterlake.ingestion.staged import merge_staged
from chatterlake.learning.sentiment import load_scorer, train_and_score
from chatterlake.models.comments import COMMENT_FACTS
from chatterlake.models.dates import Calendar, read_calendar
from chatterlake.models.posts import POST_FACTS
from chatterlake.models.users import USERS
from chatterlake.plans.dashboard import (
    DATASETS,
    compute_report,
    count_dataset_rows,
    refresh_dashboard,
)
from chatterlake.plans.refresh import (
    NothingToLoadError,
    build_models,
    ingest,
    build_model_inventory,
)
from chatterlake.plans.rescoring import rescore
from chatterlake.plans.upkeep import update_post_counters
from chatterlake.quality.casts import CastViolationError, check_casts
from chatterlake.quality.checks import run_relationship_tests, run_source_tests
from chatterlake.scoring.external import TEXT_MODEL_SETTING, make_text_model_scorer
from chatterlake.scoring.incremental import backfill_scores, backlog, update_scores
from chatterlake.scoring.lexicon import read_lexicon_scorer
from chatterlake.scoring.scores import SCORES, Scorer
from chatterlake.session import build_session
from chatterlake.sources.inputs import SCHEMAS, get_input_location, read_input
from chatterlake.sources.scratch import materialize
from chatterlake.sources.warehouse import Warehouse
from chatterlake.streaming import loads, models, monitors
from chatterlake.streaming.runner import read_inbox, start, stream_bronze

# Commands that create the bronze table if it does not exist.
BOOTSTRAP_COMMANDS = ("ingest", "merge", "refresh", "stream")
STREAMS = (
    "staged",
    "batches",
    "scores",
    "summary",
    "users",
    "hourly",
    "bursts",
    "early",
)


class Jobs:
    """CLI commands that run against a warehouse."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self._spark = spark
        self._options = args
        if args.command in BOOTSTRAP_COMMANDS:
            self._warehouse = open_warehouse(
                spark, args.input, args.warehouse, args.environment
            )
        else:
            self._warehouse = Warehouse(spark, args.warehouse, args.environment)

    def ingest(self) -> None:
        """Load scrape batches or paginated API responses into bronze, then build silver and gold."""
        batches = self._read(self._options.table)
        if self._options.table == "api_responses":
            batches = materialize(build_scrape_batches(batches))
        _show(
            build_model_inventory(
                self._warehouse,
                ingest(self._warehouse, batches, self._scorer(), self._calendar()),
            )
        )

    def merge(self) -> None:
        """Merge the staged events into bronze and quarantine the invalid ones."""
        print(
            f"{merge_staged(self._warehouse, self._read('staged_events'))} events inserted"
        )

    def refresh(self) -> None:
        """Build silver and gold from bronze."""
        _show(
            build_model_inventory(
                self._warehouse,
                build_models(self._warehouse, self._scorer(), self._calendar()),
            )
        )

    def score(self) -> None:
        """Incrementally score newly ingested comments; the next refresh propagates the scores to gold."""
        update_scores(
            self._warehouse.table(SCORES), read_bronze(self._warehouse), self._scorer()
        )

    def rescore(self) -> None:
        """Rescore all comments after a scorer change and switch the gold tables to the new scores."""
        rescore(self._warehouse, self._scorer(), self._options.change)

    def backlog(self) -> None:
        """Show how many comments are unscored, and how many of those arrived too late for a refresh."""
        _show(
            backlog(self._warehouse.table(SCORES).read(), read_bronze(self._warehouse))
        )

    def backfill(self) -> None:
        """Score comments missing from the score table; the next refresh propagates the scores to gold."""
        backfill_scores(
            self._warehouse.table(SCORES), read_bronze(self._warehouse), self._scorer()
        )

    def counters(self) -> None:
        """Update the post fact table from re-scraped posts in the staged events."""
        changes = update_post_counters(self._warehouse, self._read("staged_events"))
        self._warehouse.create_namespaces()
        self._warehouse.publish(POST_FACTS)
        _show(changes.groupBy("change_type").count())

    def check(self) -> None:
        """Run data quality checks: bronze source tests, gold referential integrity and payload casts."""
        events = read_bronze(self._warehouse)
        _show(run_source_tests({EVENTS.name: events}))
        posts, comments, users = (
            self._warehouse.table(spec).read()
            for spec in (POST_FACTS, COMMENT_FACTS, USERS)
        )
        _show(
            run_relationship_tests(
                posts, comments, users, read_calendar(self._warehouse)
            )
        )
        _show(
            check_casts(self._warehouse, events, self._options.strict)
            .groupBy("model_name", "column_name")
            .count()
        )

    def dashboard(self) -> None:
        """Write the dashboard datasets for every saved filter."""
        location = self._options.filters or get_input_location(
            self._options.input, "dashboard_filters"
        )
        filters = self._spark.read.schema(SCHEMAS["dashboard_filters"]).parquet(
            location
        )
        datasets = refresh_dashboard(
            self._warehouse, filters, self._read("stop_words"), self._options.output
        )
        _show(
            count_dataset_rows(datasets, filters)
            .groupBy("filter_id")
            .pivot("dataset")
            .sum("row_count")
            .sort("filter_id")
        )

    def report(self) -> None:
        """Compute one dashboard report for the given dates, platforms and accounts."""
        args = self._options
        selection = FilterSelection(
            args.preset, args.start, args.end, args.platforms, args.accounts
        )
        _write_or_show(
            compute_report(
                self._warehouse, args.name, selection, self._read("stop_words")
            ),
            args.output,
        )

    def train(self) -> None:
        """Train a sentiment model on the stored comments that have human labels, for use with --model."""
        comments = self._warehouse.table(COMMENT_FACTS).read()
        _, accuracy = train_and_score(
            comments, self._read("comment_labels"), self._options.output
        )
        print(f"Accuracy on held-out comments: {accuracy}")

    def stream(self) -> None:
        """Run a streaming job: `staged` and `batches` load inbox files into bronze; the others stream from bronze."""
        spark = self._spark
        args = self._options
        warehouse = self._warehouse

        def stream_inbox(name: str) -> DataFrame:
            return read_inbox(
                spark, args.inbox or f"{args.input}/{name}", name, args.max_bytes
            )

        events = stream_bronze(warehouse, args.max_bytes)
        writer = {
            "staged": lambda: loads.merge_staged_stream(
                stream_inbox("staged_events"), warehouse
            ),
            "batches": lambda: loads.load_batch_stream(
                stream_inbox("scrape_batches"), warehouse
            ),
            "scores": lambda: models.score_stream(events, warehouse, self._scorer()),
            "summary": lambda: models.summary_stream(events, warehouse, self._scorer()),
            "users": lambda: models.user_stream(events, warehouse),
            "hourly": lambda: monitors.hourly_stream(events, warehouse, self._scorer()),
            "bursts": lambda: monitors.burst_stream(events, warehouse),
            "early": lambda: monitors.early_comment_stream(events, warehouse),
        }[args.job]()
        checkpoint = (
            f"{warehouse.location}/{warehouse.namespace('checkpoints')}/{args.job}"
        )
        start(spark, writer, checkpoint, args.every).awaitTermination()

    def expired(self) -> None:
        """List the directories of superseded table versions, which can be deleted once they have no active readers."""
        for folder in self._warehouse.expired_folders():
            print(folder)

    def _read(self, name: str) -> DataFrame:
        return read_input(self._spark, self._options.input, name)

    def _calendar(self) -> Calendar:
        return Calendar(*self._options.calendar)

    def _scorer(self) -> Scorer:
        if self._options.model:
            return load_scorer(self._options.model)
        if self._options.text_model or self._spark.conf.get(TEXT_MODEL_SETTING, None):
            return make_text_model_scorer(self._warehouse, self._options.text_model)
        return read_lexicon_scorer(self._spark, self._options.input)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chatterlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    parsers = {}
    for name, job in vars(Jobs).items():
        if not name.startswith("_"):
            parsers[name] = job_parser = subparsers.add_parser(
                name, help=job.__doc__, description=job.__doc__
            )
            job_parser.add_argument(
                "--input", required=True, help="folder with the input tables"
            )
            job_parser.add_argument(
                "--warehouse", required=True, help="folder of the stored tables"
            )
            job_parser.add_argument(
                "--environment",
                default="dev",
                help="prod, or a suffix for the namespaces",
            )
    for name in ("ingest", "refresh", "score", "rescore", "backfill", "stream"):
        scorer_group = parsers[name].add_mutually_exclusive_group()
        scorer_group.add_argument(
            "--model",
            help="a stored sentiment model to score with, in place of the lexicon",
        )
        scorer_group.add_argument(
            "--text-model",
            help="the loader of your own model, as package.module:function",
        )
    parsers["ingest"].add_argument(
        "--table",
        choices=("scrape_batches", "api_responses"),
        default="scrape_batches",
        help="the table to load",
    )
    parsers["rescore"].add_argument(
        "--change", required=True, help="a name under which the old scores are kept"
    )
    parsers["report"].add_argument("name", choices=DATASETS)
    parsers["report"].add_argument(
        "--preset",
        choices=DATE_PRESETS,
        default="Custom",
        help="overrides the two dates",
    )
    parsers["report"].add_argument(
        "--start", type=date.fromisoformat, help="the first day of posting"
    )
    parsers["report"].add_argument(
        "--end", type=date.fromisoformat, help="the last day of posting"
    )
    parsers["report"].add_argument(
        "--platforms", nargs="+", help="only these platforms"
    )
    parsers["report"].add_argument("--accounts", nargs="+", help="only these handles")
    parsers["report"].add_argument(
        "--output", help="a new folder for the result; without it, show the first rows"
    )
    for name in ("ingest", "refresh"):
        parsers[name].add_argument(
            "--calendar",
            nargs=2,
            type=date.fromisoformat,
            default=(),
            metavar=("FROM", "UNTIL"),
            help=f"the days that reports cover, if not from {Calendar.start} until before {Calendar.end}",
        )
    parsers["check"].add_argument(
        "--strict", action="store_true", help="fail on any unconvertible payload value"
    )
    parsers["dashboard"].add_argument(
        "--output", required=True, help="folder for the datasets"
    )
    parsers["dashboard"].add_argument(
        "--filters", help="saved filters, if not those in the input folder"
    )
    parsers["train"].add_argument(
        "--output", required=True, help="a new folder for the model"
    )
    parsers["stream"].add_argument("job", choices=STREAMS)
    parsers["stream"].add_argument(
        "--inbox", help="folder in which files land, if not <input>/<table name>"
    )
    parsers["stream"].add_argument(
        "--every", help="an interval such as '5 minutes'; without it, catch up and stop"
    )
    parsers["stream"].add_argument(
        "--max-bytes", type=int, help="the most bytes of files to take at a time"
    )

    query_parser = subparsers.add_parser("query", help="Run one named query.")
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument(
        "--input", required=True, help="folder with the input tables"
    )
    query_parser.add_argument(
        "--warehouse", help="read the stored tables here in place of the raw events"
    )
    query_parser.add_argument(
        "--environment", default="dev", help="the environment of that warehouse"
    )
    query_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, show the first rows",
    )
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {query.__doc__}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chatterlake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        if args.command == "query":
            _run_query(spark, args)
        else:
            getattr(Jobs(spark, args), args.command)()
    except (FileNotFoundError, NothingToLoadError, CastViolationError) as error:
        sys.exit(f"chatterlake {args.command}: {error}")


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = discover_queries()[args.name]
    if not args.warehouse:
        result = query(spark, args.input)
    elif reads_warehouse(query):
        result = query(
            spark, args.input, Warehouse(spark, args.warehouse, args.environment)
        )
    else:
        sys.exit(f"chatterlake query: {args.name} works on the input tables only")
    _write_or_show(result, args.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    df.show(50, truncate=60)
