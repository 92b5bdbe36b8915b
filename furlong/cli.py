"""The command line: one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from furlong.clustering.comparison import METHODS
from furlong.clustering.kinds import cluster_by_kind
from furlong.clustering.sets import PointSets
from furlong.days import parse_day, get_date_span
from furlong.jobs import (
    backfill,
    daily,
    history,
    ingest,
    prediction,
    scoring,
    search,
    tracks,
    training,
    warehouse,
)
from furlong.jobs.replay import replay_months
from furlong.learning.ablation import FACTORS_OF, evaluate_feature_ablation
from furlong.learning.metrics import METRICS
from furlong.learning.neighbours import REACH
from furlong.plans.history import with_line_ids
from furlong.plans.scoring import MAX_PICKS_PER_RACE
from furlong.plans.splits import SEED, TEST_SHARE
from furlong.queries.catalogue import named_queries
from furlong.schemas import chosen_specialities
from furlong.session import build_session, pin
from furlong.sources.archive import read_lines
from furlong.sources.file_table import WRITE_MODES
from furlong.sources.parameters import (
    SUPPORTED_CLASSIFIERS,
    parse_classifier_names,
    read_parameter_folder,
)
from furlong.sources.tables import read_table
from furlong.sources.warehouse import WAREHOUSE_TABLES
from furlong.sources.workspace import Workspace
from furlong.streaming.health import follow_fetch_health
from furlong.streaming.ingest import follow_history, follow_payouts, live_history
from furlong.streaming.landing import Landing
from furlong.streaming.picks import follow_cards, follow_picks, follow_scores

log = logging.getLogger(__name__)

_STREAMING_JOBS = {
    "history": follow_history,
    "health": follow_fetch_health,
    "cards": follow_cards,
    "picks": follow_picks,
    "scores": follow_scores,
}


def _day(text: str) -> date:
    return parse_day(text, date.today())


def _months(text: str) -> list[date]:
    return [datetime.strptime(month, "%m %Y").date() for month in text.split(",")]


def _setting(text: str) -> tuple[str, float]:
    name, value = text.split("=")
    return name, json.loads(value)


_OPTIONS = {
    "--start": {
        "type": _day,
        "help": "first day, as ddMMyyyy, ddMMyy, today or yesterday",
    },
    "--end": {"type": _day, "help": "the day after the last"},
    "--count": {"type": int, "help": "number of days, if there is no end"},
    "--step": {"type": int, "default": 1, "help": "take every so many days"},
    "--last": {"type": _day, "help": "last run day, to catch up on several"},
    "--specialities": {"help": "comma-separated; all four by default"},
    "--folder": {"help": "run folder, such as '03 2023'"},
    "--mode": {"choices": WRITE_MODES, "default": "append"},
    "--dry-run": {"action": "store_true", "help": "show the rows and write nothing"},
    "--max-days": {"type": int, "help": "stop after this many days"},
    "--retry-failed": {
        "action": "store_true",
        "help": "try days without a usable programme again",
    },
    "--classifiers": {
        "help": "comma-separated short names, such as ridge,adaboost; all by default"
    },
    "--rows": {"help": "history rows per speciality: a number or max"},
    "--test-share": {"type": float, "default": TEST_SHARE},
    "--shuffle": {
        "action": "store_true",
        "help": "hold out random rows instead of the last",
    },
    "--seed": {"type": int, "default": SEED, "help": "seed of the shuffle"},
    "--months": {
        "type": _months,
        "help": "comma-separated, such as '03 2024,04 2024'; all by default",
    },
    "--features": {
        "default": ",".join(FACTORS_OF),
        "help": "comma-separated features to drop; each by default",
    },
    "classifier": {"choices": SUPPORTED_CLASSIFIERS},
    "--metrics": {
        "default": "euclidean",
        "help": "comma-separated distance names, or all",
    },
    "--reach": {
        "type": float,
        "default": REACH,
        "help": "how far Euclidean searches look; 1 is exact",
    },
    "--cap": {
        "type": int,
        "default": MAX_PICKS_PER_RACE,
        "help": "most picks per race; 0 for no limit",
    },
    "--poll-seconds": {
        "type": int,
        "help": "keep watching instead of ending when caught up",
    },
    "--buckets": {
        "type": int,
        "default": Landing.buckets_per_month,
        "help": "parts per month, fixed by the first run",
    },
    "--output": {"help": "write the result here as Parquet"},
    "--set": {
        "type": _setting,
        "action": "append",
        "default": [],
        "help": "a setting, such as radius=0.18",
    },
    "--by-kind": {
        "action": "store_true",
        "help": "give each set the settings of its kind",
    },
    "method": {"choices": list(METHODS)},
    "archive": {"help": "folder of semicolon files"},
    "landing": {"help": "folder under which new files arrive"},
    "stream": {"choices": [*_STREAMING_JOBS, "payouts"]},
    "name": {"choices": sorted(named_queries()), "metavar": "NAME"},
}
_DATE_OPTIONS = ("--start", "--end", "--count", "--step")
_INGEST_OPTIONS = (*_DATE_OPTIONS, "--specialities", "--folder", "--mode", "--dry-run")
_TRAINING_OPTIONS = (
    "--classifiers",
    "--specialities",
    "--rows",
    "--test-share",
    "--shuffle",
    "--seed",
)

# The inputs that can come from earlier jobs' files instead of the input tables.
_WORKSPACE_OUTPUTS = (
    "history",
    "stored-history",
    "live-history",
    "cards",
    "parameters",
    "results",
)


@dataclass(frozen=True)
class _Run:
    """One command's arguments, and the inputs that they name."""

    spark: SparkSession
    arguments: argparse.Namespace

    @property
    def workspace(self) -> Workspace:
        return Workspace(self.arguments.workspace)

    @property
    def folder(self) -> str:
        return self.arguments.folder or ""

    @property
    def folders(self) -> list[str] | None:
        return None if self.arguments.folder is None else [self.arguments.folder]

    @property
    def request(self) -> ingest.IngestRequest:
        given = self.arguments
        days = given.start, given.end, given.count, given.step
        return ingest.IngestRequest(
            *days, self.specialities, self.folder, given.mode, given.dry_run
        )

    @property
    def specialities(self) -> Sequence[str]:
        return chosen_specialities(self.arguments.specialities)

    @property
    def options(self) -> training.TrainingOptions:
        given = self.arguments
        chosen = (
            parse_classifier_names(getattr(given, "classifiers", None)),
            self.specialities,
        )
        return training.TrainingOptions(
            *chosen, given.rows, given.test_share, given.shuffle, given.seed
        )

    def tables(self, *names: str) -> list[DataFrame]:
        return [self.table(name) for name in names]

    def table(self, name: str) -> DataFrame:
        own = self.arguments.use
        workspace = self.workspace
        if name == "runner_history" and "stored-history" in own:
            return workspace.history_store.read(self.spark)
        if name == "runner_history" and "live-history" in own:
            return with_line_ids(live_history(workspace).read(self.spark))
        if name == "runner_history" and "history" in own:
            return training.read_runner_rows(self.spark, workspace.history)
        if name == "race_cards" and "cards" in own:
            return training.read_runner_rows(self.spark, workspace.cards, self.folder)
        if name == "param_files" and "parameters" in own:
            return read_parameter_folder(self.spark, workspace.parameters)
        if name in WAREHOUSE_TABLES and "results" in own:
            return warehouse.read_job_output(self.spark, workspace, name, self.folders)
        return read_table(self.spark, self.arguments.data, name)


_COMMANDS: dict[str, tuple[Callable[[_Run], DataFrame], Sequence[str]]] = {}


def _register_command(*options: str) -> Callable:
    def register(handler: Callable[[_Run], DataFrame]) -> Callable:
        _COMMANDS[handler.__name__.replace("_", "-")] = handler, options
        return handler

    return register


@_register_command(*_INGEST_OPTIONS)
def ingest_history(run: _Run) -> DataFrame:
    """Turn programmes and runner documents into history files."""
    return ingest.ingest_history(
        *run.tables("programme_docs", "runner_docs"), run.workspace, run.request
    )


@_register_command(*_INGEST_OPTIONS)
def ingest_cards(run: _Run) -> DataFrame:
    """Turn the documents known on race day into card files."""
    return ingest.ingest_cards(
        *run.tables("programme_docs", "runner_docs"), run.workspace, run.request
    )


@_register_command(*_INGEST_OPTIONS)
def ingest_results(run: _Run) -> DataFrame:
    """Turn programmes and dividend documents into the race catalogue and payout files."""
    ingest.ingest_catalogue(run.table("programme_docs"), run.workspace, run.request)
    return ingest.ingest_payouts(
        *run.tables("programme_docs", "payout_docs"), run.workspace, run.request
    )


@_register_command(*_DATE_OPTIONS, "--folder", "--max-days", "--retry-failed")
def backfill_history(run: _Run) -> DataFrame:
    """Ingest a long range of days, going on from where an earlier run stopped."""
    given = run.arguments
    documents = run.tables("programme_docs", "runner_docs")
    days = ingest.IngestRequest(given.start, given.end, given.count, given.step).days
    days = get_date_span(documents[0]) if days is None else days
    return backfill.backfill_history(
        *documents, run.workspace, days, run.folder, given.max_days, given.retry_failed
    )


@_register_command("--folder")
def merge_history(run: _Run) -> DataFrame:
    """Merge a folder's ingested history files into the stored history."""
    return history.merge_into_history(
        run.workspace.history.at(run.folder).read(run.spark), run.workspace
    )


@_register_command()
def compact_history(run: _Run) -> DataFrame:
    """Store the history with only the last line of each runner."""
    return history.compact_history(run.table("runner_history"), run.workspace)


@_register_command("archive")
def import_archive(run: _Run) -> DataFrame:
    """Merge a folder of old semicolon history files into the stored history."""
    rows = history.import_archive(
        read_lines(run.spark, run.arguments.archive), run.workspace
    )
    return history.merge_into_history(rows.drop("line_id"), run.workspace)


@_register_command("--mode", "--dry-run")
def export_history(run: _Run) -> DataFrame:
    """Write the history as semicolon files per speciality."""
    return history.export_history(
        run.table("runner_history"),
        run.workspace,
        run.arguments.mode,
        run.arguments.dry_run,
    )


@_register_command(*_TRAINING_OPTIONS)
def train(run: _Run) -> DataFrame:
    """Train and save a model for each parameter file."""
    return training.train_models(
        *run.tables("runner_history", "param_files"), run.workspace, run.options
    )


@_register_command(*_TRAINING_OPTIONS)
def search_models(run: _Run) -> DataFrame:
    """Find and save each classifier's best settings."""
    return search.search_models(run.table("runner_history"), run.workspace, run.options)


@_register_command(*_TRAINING_OPTIONS, "--metrics", "--reach")
def search_neighbours(run: _Run) -> DataFrame:
    """Find the best distance and number of neighbours."""
    given = run.arguments
    metrics = list(METRICS) if given.metrics == "all" else given.metrics.split(",")
    return search.search_neighbours(
        run.table("runner_history"), run.workspace, metrics, run.options, given.reach
    )


@_register_command(*_TRAINING_OPTIONS, "--folder", "--mode")
def predict(run: _Run) -> DataFrame:
    """Tip runners with the trained models."""
    inputs = run.tables("race_cards", "runner_history", "param_files")
    return prediction.predict_places(
        *inputs, run.workspace, run.options, run.folder, run.arguments.mode
    )


@_register_command("--folder", "--mode", "--cap")
def predict_panel(run: _Run) -> DataFrame:
    """Tip runners with five standard classifiers, in races where they tip few."""
    inputs = run.tables("race_cards", "runner_history")
    return prediction.predict_with_ensemble(
        *inputs, run.workspace, run.folder, run.arguments.mode, run.arguments.cap
    )


@_register_command("--folder")
def predict_tracks(run: _Run) -> DataFrame:
    """Score the cards with classifiers trained per track."""
    return tracks.predict_by_track(
        *run.tables("race_cards", "runner_history"), run.workspace
    )


@_register_command("--folder", "--specialities")
def score(run: _Run) -> DataFrame:
    """Write the score detail and the running scores of one folder or all."""
    arguments = (
        *run.tables("picks", "payouts"),
        run.workspace,
        run.folders,
        run.specialities,
    )
    scoring.write_score_detail(*arguments)
    return scoring.write_scores(*arguments)


@_register_command("--folder")
def load_warehouse(run: _Run) -> DataFrame:
    """Load the picks, payouts and races of one folder or all."""
    return warehouse.load_warehouse(
        {name: run.table(name) for name in WAREHOUSE_TABLES}, run.workspace, run.folders
    )


@_register_command("--start", "--last", "--folder")
def run_daily(run: _Run) -> DataFrame:
    """Ingest and predict a day's cards, ingest the results of the day before, and load them."""
    inputs = run.tables(
        "programme_docs", "runner_docs", "payout_docs", "runner_history"
    )
    return daily.run_daily_pipeline(
        *inputs,
        run.workspace,
        run.arguments.start or date.today(),
        run.arguments.last,
        run.folder,
    )


@_register_command(*_TRAINING_OPTIONS, "--months")
def replay(run: _Run) -> DataFrame:
    """Ingest, predict and score past months from the raw documents."""
    inputs = run.tables(
        "programme_docs", "runner_docs", "payout_docs", "runner_history", "param_files"
    )
    return replay_months(*inputs, run.workspace, run.arguments.months, run.options)


@_register_command("classifier", *_TRAINING_OPTIONS[1:], "--features")
def ablate(run: _Run) -> DataFrame:
    """Train a classifier without each feature in turn, and rate it on the held-out runners."""
    rows = run.options.split(run.table("runner_history"))
    return evaluate_feature_ablation(
        rows, run.arguments.classifier, run.arguments.features.split(",")
    )


@_register_command("stream", "landing", "--poll-seconds", "--buckets")
def follow(run: _Run) -> DataFrame:
    """Run a streaming job over newly landed files."""
    given = run.arguments
    landing = Landing(
        given.landing, poll_seconds=given.poll_seconds, buckets_per_month=given.buckets
    )
    if run.arguments.stream == "payouts":
        return follow_payouts(run.table("programme_docs"), landing, run.workspace)
    return _STREAMING_JOBS[run.arguments.stream](run.spark, landing, run.workspace)


@_register_command("method", "--set", "--by-kind")
def cluster(run: _Run) -> DataFrame:
    """Cluster the point sets by one method and store the labels."""
    method = run.arguments.method
    settings = dict(run.arguments.set)
    sets = PointSets(run.table("point_sets"))
    if run.arguments.by_kind:
        labelled = pin(
            cluster_by_kind(method, sets, run.table("point_set_kinds"), **settings)
        )
    else:
        labelled = pin(METHODS[method](sets, **settings))
    run.workspace.cluster_labels.at(method).write(labelled, "overwrite")
    return labelled


@_register_command("name")
def query(run: _Run) -> DataFrame:
    """Run a ready-made query over the input tables."""
    return named_queries()[run.arguments.name](run.spark, run.arguments.data)


def build_parser() -> argparse.ArgumentParser:
    """Return the parser of all subcommands."""
    parser = argparse.ArgumentParser(
        prog="furlong", description="Race data jobs on Apache Spark."
    )
    parser.add_argument(
        "--data", default="data", help="folder of the Parquet input tables"
    )
    parser.add_argument(
        "--workspace", default="workspace", help="folder for all outputs"
    )
    parser.add_argument(
        "--use",
        action="append",
        default=[],
        choices=_WORKSPACE_OUTPUTS,
        help="take this input from the workspace",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        command = commands.add_parser(name, help=inspect.getdoc(handler))
        command.set_defaults(handler=handler)
        for option in (*options, "--output"):
            command.add_argument(option, **_OPTIONS[option])
    return parser


def run_command(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run a parsed command and return its result."""
    return arguments.handler(_Run(spark, arguments))


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, and write its result or show the start of it."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    started = time.perf_counter()
    result = run_command(build_session(), arguments)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=30)
    log.info("finished in %.1f seconds", time.perf_counter() - started)
