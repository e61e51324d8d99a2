"""Analyse ratings, fit and apply baseline recommenders, and follow the live rating feed."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from tastefit import queries
from tastefit.models.effects import DEFAULT_LAMBDA, EffectsModel, fit_and_store
from tastefit.plans.analysis import Settings, run_analysis, run_comparison
from tastefit.plans.ingest import (
    ingest_event_files,
    ingest_files,
    count_undeclared_fields,
)
from tastefit.plans.promotion import challenge_serving_model
from tastefit.plans.reconcile import reconcile_export
from tastefit.plans.release import publish_release
from tastefit.plans.scoring import score_requests
from tastefit.plans.upkeep import refresh_stored_model
from tastefit.queries import inputs
from tastefit.session import STORED_SPLIT_KEY, build_session
from tastefit.sources import snapshots
from tastefit.sources.files import SharedPath
from tastefit.sources.tables import read_table, stream_table
from tastefit.sources.text import read_lines
from tastefit.streaming.activity import ActiveUsers, LatestRatings, TrendingMovies
from tastefit.streaming.closing import ClosedDays
from tastefit.streaming.drift import MovieDrift
from tastefit.streaming.ingest import (
    build_file_report,
    stream_landing_lines,
    load_rating_lines,
)
from tastefit.streaming.monitoring import DailyErrors, LiveMovieEffects
from tastefit.streaming.outcomes import RequestOutcomes
from tastefit.streaming.sessions import LiveSessions

# Each streaming job, and what its start() takes besides the feed.
STREAMS = {
    "latest-ratings": (LatestRatings, []),
    "trending-movies": (TrendingMovies, []),
    "active-users": (ActiveUsers, ["history"]),
    "movie-effects": (LiveMovieEffects, ["history"]),
    "daily-errors": (DailyErrors, ["model"]),
    "request-outcomes": (RequestOutcomes, ["requests", "model"]),
    "closed-days": (ClosedDays, []),
    "sessions": (LiveSessions, []),
    "movie-drift": (MovieDrift, ["model"]),
}

PATHS = {
    "ratings": "file, folder or pattern of user::movie::rating::time lines",
    "catalogue": "file, folder or pattern of movie::title::genres lines",
    "events": "file, folder or pattern of the feed's JSON lines",
    "data": "folder that holds ratings.parquet, movies.parquet and the other input tables",
    "model": "folder of a stored model",
    "out": "folder for the job's output",
}


def analyse(spark: SparkSession, args: Namespace) -> None:
    """Run or resume the whole analysis, from the text exports to the model comparison."""
    paths = args.ratings, args.catalogue, args.out
    run_analysis(spark, *paths, args.strict, _build_settings(args)).show(truncate=False)


def compare(spark: SparkSession, args: Namespace) -> None:
    """Run or resume the model comparison on stored ratings, and store the tuned model."""
    run_comparison(spark, args.data, args.out, _build_settings(args)).show(
        truncate=False
    )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load the text exports into one typed table and quarantine the bad lines."""
    print(ingest_files(spark, args.ratings, args.catalogue, args.out, args.strict).path)


def ingest_events(spark: SparkSession, args: Namespace) -> None:
    """Load the feed's JSON lines into a typed table and quarantine the bad ones."""
    ingested = ingest_event_files(spark, args.events, args.out)
    print(ingested.path)
    count_undeclared_fields(ingested).show(truncate=60)


def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Match a text export with the stored ratings, and store the rows that each side lacks."""
    ratings = read_table(spark, args.data, "ratings")
    lines = read_lines(spark, args.ratings)
    reconcile_export(ratings, lines, args.out)["sides"].show()


def fit(spark: SparkSession, args: Namespace) -> None:
    """Fit the movie and user model on all stored ratings and store it."""
    fit_and_store(inputs.ratings(spark, args.data), args.model, args.lam)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Add the feed's new events to a model stored by `fit`."""
    history = inputs.ratings(spark, args.data)
    feed = inputs.read_feed(spark, args.data)
    refresh_stored_model(args.model, history, feed)


def retrain(spark: SparkSession, args: Namespace) -> None:
    """Retune the model with the feed, and replace the stored one only by a better one."""
    history = inputs.ratings(spark, args.data)
    feed = inputs.read_feed(spark, args.data)
    challenge_serving_model(
        history, feed, args.model, args.tuning_from, args.gate_from
    ).show()


def release(spark: SparkSession, args: Namespace) -> None:
    """Merge the feed, refit, and publish all top-ten lists with their changes as one release."""
    history = inputs.ratings(spark, args.data)
    feed = inputs.read_feed(spark, args.data)
    print(publish_release(history, feed, args.out, args.lam).path)


def score(spark: SparkSession, args: Namespace) -> None:
    """Predict every requested user-movie pair from a stored model."""
    score_requests(
        read_table(spark, args.data, "score_requests"), args.model, args.out
    ).show()


def watch(spark: SparkSession, args: Namespace) -> None:
    """Load rating files as they land in a folder."""
    load_rating_lines(
        stream_landing_lines(spark, args.ratings), args.out, args.every
    ).awaitTermination()
    build_file_report(spark, args.out).show(truncate=False)


def follow(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job on the rating feed."""
    job_class, needs = STREAMS[args.job]
    if "model" in needs and not args.model:
        raise SystemExit(f"{args.job} needs --model")
    sources = {
        "history": lambda: inputs.ratings(spark, args.data),
        "model": lambda: EffectsModel.load(spark, args.model),
        "requests": lambda: stream_table(spark, args.data, "score_requests"),
    }
    job = job_class(spark, args.out)
    files = args.files_per_batch or job_class.files_per_batch
    feed = stream_table(spark, args.data, "rating_feed", files)
    given = {name: sources[name]() for name in needs}
    job.start(feed, every=args.every, **given).awaitTermination()
    job.read().show()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query, and show its first rows or write them all."""
    chosen = queries.get_queries_by_name()[args.name]
    options = {}
    if args.out and SharedPath(spark, args.out).exists():
        raise SystemExit(f"{args.out} already exists")
    if args.out and "out" in inspect.signature(chosen).parameters:
        options["out"] = f"{args.out}/_stored"
    if args.split:
        spark.conf.set(STORED_SPLIT_KEY, args.split)
    result = chosen(spark, args.data, **options)
    if args.out:
        result.write.parquet(args.out, mode="append")
    else:
        result.show(truncate=60)


def superseded(spark: SparkSession, args: Namespace) -> None:
    """List the snapshots in a job's folder that are no longer needed and may be deleted."""
    for path in snapshots.list_superseded_snapshots(spark, args.out):
        print(path)


def _build_settings(args: Namespace) -> Settings:
    return Settings(args.seed, args.validation_share, args.test_share, args.lambdas)


def _add_settings_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--seed", type=int, help="of both hold-outs (default 1)")
    parser.add_argument(
        "--validation-share", type=float, help="of all ratings (default 0.1)"
    )
    parser.add_argument(
        "--test-share", type=float, help="of the development set (default 0.2)"
    )
    parser.add_argument(
        "--lambdas", type=float, nargs="+", help="to try (default 0, 0.5, ..., 10)"
    )
    parser.set_defaults(**vars(Settings()))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tastefit", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(action: Callable, *paths: str) -> ArgumentParser:
        name = action.__name__.replace("_", "-")
        sub = commands.add_parser(name, help=action.__doc__, description=action.__doc__)
        sub.set_defaults(action=action)
        for path in paths:
            sub.add_argument(f"--{path}", required=True, help=PATHS[path])
        return sub

    analysing = command(analyse, "ratings", "catalogue", "out")
    for comparing in (analysing, command(compare, "data", "out")):
        _add_settings_arguments(comparing)
    for loading in (analysing, command(ingest, "ratings", "catalogue", "out")):
        loading.add_argument(
            "--strict", action="store_true", help="fail on any bad rating line"
        )
    command(ingest_events, "events", "out")
    command(reconcile, "data", "ratings", "out")
    for fitting in (command(fit, "data", "model"), command(release, "data", "out")):
        fitting.add_argument("--lam", type=float, help="shrinkage (default 3)")
        fitting.set_defaults(lam=DEFAULT_LAMBDA)
    command(refresh, "data", "model")
    retraining = command(retrain, "data", "model")
    for option, use in (
        ("--tuning-from", "tune on"),
        ("--gate-from", "judge both models on"),
    ):
        meaning = f"first UTC day of the events to {use}, as YYYY-MM-DD"
        retraining.add_argument(
            option, required=True, type=date.fromisoformat, help=meaning
        )
    command(score, "data", "model", "out")
    following = command(follow, "data", "out")
    following.add_argument("job", choices=STREAMS)
    following.add_argument("--model", help=PATHS["model"])
    following.add_argument(
        "--files-per-batch", type=int, help="most feed files to read at once"
    )
    for streaming in (following, command(watch, "ratings", "out")):
        streaming.add_argument(
            "--every", help="keep running, with a batch this often: '1 minute'"
        )
    querying = command(query, "data")
    querying.add_argument(
        "name", choices=queries.get_queries_by_name(), metavar="name", help="see `list`"
    )
    querying.add_argument(
        "--out", help="new folder for the result; other output goes to _stored"
    )
    querying.add_argument(
        "--split", help="folder of stored hold-outs to use instead of new ones"
    )
    command(superseded, "out")
    commands.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in queries.get_queries_by_name().items():
            print(f"{name}: {inspect.getdoc(function)}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tastefit").setLevel(logging.INFO)
    args.action(build_session(), args)
