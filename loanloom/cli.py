"""Loan-risk jobs on Spark: from raw exports to default models and approval thresholds."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from loanloom.decisions.pricing import Policy
from loanloom.decisions.thresholds import ThresholdGrid
from loanloom.functions.draws import DEFAULT_SEED
from loanloom.ingest.cleaning import clean_exports
from loanloom.ingest.current_loans import CurrentLoans
from loanloom.ingest.export_files import RECORD_KEYS, ingest_raw_files, load_files
from loanloom.ingest.history import StatusHistory
from loanloom.ingest.servicing import LoanStatuses
from loanloom.models.deployment import ApplicationScorer
from loanloom.models.forest import ForestSettings
from loanloom.models.isotonic import FIT_CUTOFF_DATE, recalibrate
from loanloom.models.scorecard import (
    APPROVAL_THRESHOLD,
    CONSUMER_BOOK_INTERCEPT,
    Scorecard,
)
from loanloom.models.validation import FOLDS
from loanloom.plans import decision_run, risk_run
from loanloom.plans.open_book_run import run_on_open_book
from loanloom.plans.profile_run import profile_exports
from loanloom.plans.validation_run import run_cross_validation
from loanloom.schema import (
    LOAN_COLUMNS,
    LOAN_KEY,
    DataError,
    require_columns,
    require_unique_keys,
)
from loanloom.sinks.folders import size_in_bytes
from loanloom.sinks.outputs import OutputFolder
from loanloom.sources.csv_files import CsvFiles, read_csv_files, csv_files_from_records
from loanloom.sources.synthetic import synthetic_loans
from loanloom.streaming import applications, statuses
from loanloom.streaming.exports import ExportCleaning
from loanloom.streaming.feeds import read_file_stream
from loanloom.streaming.grades import GradeDefaultRates
from loanloom.streaming.jobs import StreamJob
from loanloom.streaming.scores import LiveSweep
from loanloom.tuning import default_settings, shuffle_settings
from loanloom.workspace import temporary_workspace

log = logging.getLogger(__name__)

# The Parquet tables that a command may take, by the name of their option.
_INPUTS = {
    "loans": "typed, finished loans",
    "exports": "raw export cells",
    "records": "CSV records, one per row",
    "scores": "default probabilities by loan and model",
    "updates": "status updates from servicing",
    "applications": "loan applications",
}
# What identifies a loan in the output of `load`, in that of `clean`, and in any other book.
_DEFAULT_KEY_CANDIDATES = (RECORD_KEYS, ("row_id",), LOAN_KEY)


class Commands:
    """The jobs of the command line. A method that returns a summary has it printed."""

    def __init__(self, spark: SparkSession, options: Namespace):
        self.spark = spark
        self.options = options
        self.output = OutputFolder(options.output, options.command)

    def run(self) -> DataFrame:
        """Profile a book, train and judge both models, and choose the approval threshold."""
        options = self.options
        source = options.csv or options.records or options.loans or "synthetic"
        settings = risk_run.RunSettings(
            data_source=_basename(source),
            seed=options.seed,
            row_cap=options.row_cap if options.csv or options.records else 0,
            strict=options.strict,
            fit_on_training_only=options.fit_on_training_only,
            undo_balancing=options.undo_balancing,
            forest=self._forest(),
            policy=self._policy(),
            grid=self._grid(),
        )
        if options.csv or options.records:
            return risk_run.run_on_export_files(
                self._files(), self.output, settings
            ).tiers()
        if options.loans:
            book, keys = self._book()
        else:
            invented = synthetic_loans(self.spark, options.synthetic, options.seed)
            book = self.output.table("synthetic_loans", invented)
            keys = LOAN_KEY
        return risk_run.run_on_book(book, self.output, settings, keys).tiers()

    def run_open(self) -> None:
        """Train on the finished loans of the live book, and price those that are still open."""
        run_on_open_book(
            self._table("exports"), self._table("updates"), self.output, self._policy()
        )

    def cross_validate(self) -> None:
        """Score and price every loan of a book by models that were trained on the other folds."""
        settings = risk_run.RunSettings(
            _basename(self.options.loans),
            self.options.seed,
            forest=self._forest(),
            policy=self._policy(),
            grid=self._grid(),
        )
        book, keys = self._book()
        run_cross_validation(book, self.output, settings, keys, self.options.folds)

    def recalibrate(self) -> None:
        """Learn what default rates given scores stand for, and tier and price by those."""
        scores = self._table("scores")
        loans = self._table("loans")
        recalibrate(scores, loans, self.output, self.options.fit_before, self._policy())

    def decide(self) -> DataFrame:
        """Tier and price loans by given scores, and choose each model's approval threshold."""
        scores = self._table("scores")
        loans = self._table("loans")
        return decision_run.decide(
            scores, loans, self.output, self._policy(), self._grid()
        )

    def scorecard(self) -> DataFrame:
        """Clean raw exports, and tier and price them by the fixed scorecard."""
        return decision_run.score_exports(
            self._table("exports"), self.output, self.options.intercept, self._policy()
        )

    def profile(self) -> None:
        """Clean raw exports, and write the tables behind the exploration charts."""
        profile_exports(self._table("exports"), self.output)

    def land(self) -> None:
        """Store all records of CSV export files as one raw table of text cells."""
        ingest_raw_files(self._files(), self.output)

    def load(self) -> None:
        """Load CSV export files of differing layouts into one typed table of finished loans."""
        load_files(
            self._files(), self.output, self.options.row_cap, self.options.strict
        )

    def clean(self) -> None:
        """Turn raw export cells into a typed table of finished loans."""
        clean_exports(self._table("exports"), self.output, self.options.strict)

    def merge(self) -> None:
        """Merge exports into the table of every loan's current record."""
        CurrentLoans(self.spark, self.output).merge(self._table("exports"))

    def refresh(self) -> None:
        """Bring the outcomes of exported loans up to date from the servicing feed."""
        stored = LoanStatuses(self.spark, self.output)
        outcomes = stored.refresh(self._table("exports"), self._table("updates"))
        self.output.table("outcomes", outcomes)

    def history(self) -> None:
        """Merge exports and the servicing feed into every loan's dated status periods."""
        StatusHistory(self.spark, self.output).merge(
            self._table("exports"), self._table("updates")
        )

    def train(self) -> None:
        """Train the forest on a whole book, and save it with its preprocessing."""
        book, keys = self._book()
        scorer = ApplicationScorer.fit(book, self._forest(), self.options.seed, keys)
        scorer.save(self.spark, self.output)

    def score(self) -> None:
        """Score, tier and price applications with a saved forest."""
        scorer = ApplicationScorer.load(self.spark, OutputFolder(self.options.model))
        scored = scorer.score(self._table("applications"), self._policy())
        self.output.table("scored_applications", scored)

    def stream_exports(self) -> None:
        """Clean export records as they land."""
        self._follow(ExportCleaning(self.spark, self.output), "loan_exports")

    def stream_decisions(self) -> None:
        """Approve or decline each application as it arrives."""
        job = applications.ApplicationDecisions(
            self.spark,
            self.output,
            self._scorecard(),
            self.options.threshold,
            self._policy(),
        )
        self._follow(job, "applications")

    def stream_exposure(self) -> None:
        """Follow the amounts requested and the expected loss by tier, over a sliding week."""
        job = applications.TierExposure(
            self.spark, self.output, self._scorecard(), self._policy()
        )
        self._follow(job, "applications")

    def stream_missing(self) -> None:
        """Keep a daily report of the fields that applications lack."""
        self._follow(
            applications.MissingMonitor(self.spark, self.output), "applications"
        )

    def stream_statuses(self) -> None:
        """Keep each loan's latest status."""
        self._follow(statuses.LatestStatus(self.spark, self.output), "status_updates")

    def stream_grades(self) -> None:
        """Keep each grade's default rate current as status updates arrive."""
        job = GradeDefaultRates(self.spark, self.output, self._table("exports"))
        self._follow(job, "status_updates")

    def stream_sweep(self) -> None:
        """Keep the approval sweep current as scores arrive."""
        job = LiveSweep(
            self.spark, self.output, self._table("loans"), self._policy(), self._grid()
        )
        self._follow(job, "loan_scores")

    def _follow(self, job: StreamJob, table: str) -> None:
        feed = read_file_stream(self.spark, self.options.landing, table)
        if self.options.every:
            job.start(feed, self.options.every).awaitTermination()
        else:
            job.catch_up(feed)

    def _table(self, option: str) -> DataFrame:
        return self.spark.read.parquet(getattr(self.options, option))

    def _book(self) -> tuple[DataFrame, Sequence[str]]:
        """The table of loans and the columns that are checked to identify them."""
        book = self._table("loans")
        usual = next(
            (
                keys
                for keys in _DEFAULT_KEY_CANDIDATES
                if set(keys) <= set(book.columns)
            ),
            LOAN_KEY,
        )
        keys = usual if self.options.key == "auto" else self.options.key.split(",")
        require_columns(book, [*keys, *LOAN_COLUMNS])
        require_unique_keys(book, keys)
        return book, keys

    def _files(self) -> CsvFiles:
        if self.options.csv:
            return read_csv_files(
                self.spark, self.options.csv, vars(self.options).get("row_cap", 0)
            )
        return csv_files_from_records(self._table("records"))

    def _scorecard(self) -> Scorecard:
        loans = self._table("loans")
        return applications.load_or_fit_scorecard(
            loans, self.output, self.options.intercept
        )

    def _policy(self) -> Policy:
        return Policy(
            self.options.low_limit,
            self.options.medium_limit,
            self.options.recovery_rate,
        )

    def _grid(self) -> ThresholdGrid:
        return ThresholdGrid(
            self.options.lowest, self.options.highest, self.options.steps
        )

    def _forest(self) -> ForestSettings:
        return ForestSettings(
            self.options.trees,
            self.options.depth,
            bins=self.options.bins,
            task_memory_mb=self.options.tree_memory,
        )


# Options, in the groups that commands share: each with its default and its meaning.
_MEMORY_OPTION = {
    "memory": (
        "4g",
        "heap of Spark on this machine, unless spark-submit has started it",
    )
}
_KEY_OPTION = {"key": ("auto", "columns that identify a loan, separated by commas")}
_FOLDS_OPTION = {"folds": (FOLDS, "number of folds")}
_FIT_BEFORE_OPTION = {
    "fit-before": (FIT_CUTOFF_DATE, "learn from the loans issued before this date")
}
_SEED_OPTION = {"seed": (DEFAULT_SEED, "seed of all random choices")}
_ROW_CAP_OPTION = {"row-cap": (0, "records to read of each CSV file; 0 for all")}
_STRICT_OPTION = {"strict": (False, "stop at an unreadable percent cell")}
_TRAINING_OPTIONS = {
    "fit-on-training-only": (
        False,
        "keep test loans out of the medians and category codes",
    ),
    "undo-balancing": (
        False,
        "price at the book's default rate, not at the balanced one",
    ),
}
_INTERCEPT_OPTION = {
    "intercept": (CONSUMER_BOOK_INTERCEPT, "the scorecard's intercept")
}
_THRESHOLD_OPTION = {
    "threshold": (APPROVAL_THRESHOLD, "approve probabilities below this")
}
_POLICY_OPTIONS = {
    "low-limit": (Policy.low_limit, "probabilities below this are Low risk"),
    "medium-limit": (
        Policy.medium_limit,
        "other probabilities below this are Medium risk",
    ),
    "recovery-rate": (
        Policy.recovery_rate,
        "share of a loan that is recovered after default",
    ),
}
_GRID_OPTIONS = {
    "lowest": (ThresholdGrid.low, "lowest approval threshold to try"),
    "highest": (ThresholdGrid.high, "highest approval threshold to try"),
    "steps": (ThresholdGrid.steps, "number of thresholds to try"),
}
_FOREST_OPTIONS = {
    "trees": (ForestSettings.trees, "trees in the forest"),
    "depth": (ForestSettings.max_depth, "greatest depth of a tree"),
    "bins": (
        ForestSettings.bins,
        "quantiles of a feature among which splits are sought",
    ),
    "tree-memory": (
        ForestSettings.task_memory_mb,
        "MB for a task's rows and split statistics",
    ),
}


def build_parser() -> ArgumentParser:
    """The parser of all commands and their options."""
    parser = ArgumentParser(prog="loanloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def batch(job: Callable, inputs: Sequence[str], *groups: dict) -> ArgumentParser:
        name = job.__name__.replace("_", "-")
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job, command=name)
        for table in inputs:
            command.add_argument(
                f"--{table}", required=True, help=f"table of {_INPUTS[table]}"
            )
        output = {"output": (f"outputs/{name}", "folder for all that the job writes")}
        for group in (output, _MEMORY_OPTION, *groups):
            for option, (default, meaning) in group.items():
                kind = (
                    {"action": "store_true"}
                    if default is False
                    else {"type": type(default)}
                )
                told = f"{meaning} (default: {default})"
                command.add_argument(f"--{option}", default=default, help=told, **kind)
        return command

    def choose_input(command: ArgumentParser, tables: Sequence[str]) -> None:
        choice = command.add_mutually_exclusive_group(required=True)
        choice.add_argument("--csv", help="a CSV export file, or a folder tree of them")
        for table in tables:
            choice.add_argument(f"--{table}", help=f"table of {_INPUTS[table]}")
        if "loans" in tables:
            choice.add_argument(
                "--synthetic", type=int, help="try it on this many invented loans"
            )

    def stream(job: Callable, inputs: Sequence[str], *groups: dict) -> None:
        command = batch(job, inputs, *groups)
        command.add_argument(
            "--landing", required=True, help="folder in which Parquet files land"
        )
        command.add_argument(
            "--every", help="like '1 minute'; without it, catch up and stop"
        )

    run_options = (
        _ROW_CAP_OPTION,
        _STRICT_OPTION,
        _KEY_OPTION,
        _SEED_OPTION,
        _TRAINING_OPTIONS,
        _FOREST_OPTIONS,
        _POLICY_OPTIONS,
        _GRID_OPTIONS,
    )
    choose_input(batch(Commands.run, [], *run_options), ["records", "loans"])
    batch(Commands.run_open, ["exports", "updates"], _POLICY_OPTIONS)
    batch(
        Commands.cross_validate,
        ["loans"],
        _KEY_OPTION,
        _FOLDS_OPTION,
        _SEED_OPTION,
        _FOREST_OPTIONS,
        _POLICY_OPTIONS,
        _GRID_OPTIONS,
    )
    batch(
        Commands.recalibrate, ["scores", "loans"], _FIT_BEFORE_OPTION, _POLICY_OPTIONS
    )
    batch(Commands.decide, ["scores", "loans"], _POLICY_OPTIONS, _GRID_OPTIONS)
    batch(Commands.scorecard, ["exports"], _INTERCEPT_OPTION, _POLICY_OPTIONS)
    batch(Commands.profile, ["exports"])
    choose_input(batch(Commands.land, []), ["records"])
    choose_input(batch(Commands.load, [], _ROW_CAP_OPTION, _STRICT_OPTION), ["records"])
    batch(Commands.clean, ["exports"], _STRICT_OPTION)
    batch(Commands.merge, ["exports"])
    batch(Commands.refresh, ["exports", "updates"])
    batch(Commands.history, ["exports", "updates"])
    batch(Commands.train, ["loans"], _KEY_OPTION, _SEED_OPTION, _FOREST_OPTIONS)
    score = batch(Commands.score, ["applications"], _POLICY_OPTIONS)
    score.add_argument(
        "--model", required=True, help="output folder of the command train"
    )

    stream(Commands.stream_exports, [])
    stream(
        Commands.stream_decisions,
        ["loans"],
        _INTERCEPT_OPTION,
        _THRESHOLD_OPTION,
        _POLICY_OPTIONS,
    )
    stream(Commands.stream_exposure, ["loans"], _INTERCEPT_OPTION, _POLICY_OPTIONS)
    stream(Commands.stream_missing, [])
    stream(Commands.stream_statuses, [])
    stream(Commands.stream_grades, ["exports"])
    stream(Commands.stream_sweep, ["loans"], _POLICY_OPTIONS, _GRID_OPTIONS)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code: 1 if the input can't give a meaningful result."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("loanloom").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("loanloom")
    spark = builder.config("spark.driver.memory", options.memory).getOrCreate()
    inputs = filter(
        None, (vars(options).get(name) for name in (*_INPUTS, "csv", "landing"))
    )
    settings = shuffle_settings(
        spark, sum(size_in_bytes(spark, path) for path in inputs)
    )
    try:
        with default_settings(spark, settings), temporary_workspace(spark):
            summary = options.job(Commands(spark, options))
            if summary is not None:
                summary.show(truncate=False)
    except (DataError, FileExistsError) as problem:
        log.error("stopped: %s", problem)
        return 1
    log.info("outputs are in %s", options.output)
    return 0


def _basename(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]
