"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from fairrent.functions.times import utc_now
from fairrent.operators import dashboard, deals, events, history
from fairrent.plans import backfill, collection, daily, reporting, retention, training
from fairrent.queries.catalog import all_queries
from fairrent.session import build_session
from fairrent.sources.feed import Paging
from fairrent.sources.metrics_table import RETENTION
from fairrent.sources.stores import find_superseded_dirs
from fairrent.sources.workspace import Workspace
from fairrent.streaming.deal_alerts import DealAlerts
from fairrent.streaming.incremental import IncrementalRun
from fairrent.streaming.monitors import JobCounters, PriceDrift, QualityMonitor
from fairrent.streaming.page_ingest import PageIngest

Arguments = argparse.Namespace

STREAMS = {
    stream.name: stream
    for stream in (
        IncrementalRun,
        PageIngest,
        DealAlerts,
        QualityMonitor,
        PriceDrift,
        JobCounters,
    )
}

# Each option group maps a flag to its ``add_argument`` keyword arguments.
_FEED_OPTIONS = {
    "--pages": {
        "help": "folder of page files, to read instead of the listing_pages table"
    },
    "--page-size": {
        "type": int,
        "default": Paging.page_size,
        "help": "listings on a full page",
    },
}
_TRAINING_OPTIONS = {
    "--trials": {"type": int, "default": training.Effort.trials},
    "--trial-trees": {"type": int, "default": training.Effort.trial_trees},
    "--trees": {"type": int, "default": training.Effort.final_trees},
    "--parallel-trials": {"type": int, "default": training.Effort.parallel_trials},
}
_SOURCE_OPTIONS = {
    "--source": {"default": "manual", "help": "who started the run, for the job log"}
}
_SAVE_OPTIONS = {
    "--save": {"help": "a new folder to write the result to, instead of showing it"}
}
_DATE_RANGE_OPTIONS = {
    "--first-day": {"type": date.fromisoformat, "default": date.min},
    "--last-day": {"type": date.fromisoformat, "default": date.max},
}


def _paging(args: Arguments) -> Paging:
    return Paging(args.page_size)


def _build_training_config(args: Arguments) -> training.Effort:
    return training.Effort(
        args.trials, args.trial_trees, args.trees, args.parallel_trials
    )


def _show_or_save(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)


def _show_daily_result(result: daily.DailyResult) -> None:
    print(f"{result.day}, model version {result.model.version}: {result.measures}")
    print(f"Training set: {result.upsert._asdict()}")
    top_deals_df = (
        result.report.where(deals.is_deal()).orderBy("deal_rank").limit(deals.TOP_COUNT)
    )
    _show_or_save(
        top_deals_df.select(
            "deal_rank", "id", "station", "price", "price_preds", "price_diff"
        )
    )


def _show_training_result(result: training.TrainingResult) -> None:
    print(f"Run {result.run_id}: {result.search.best.parameters}")
    print(
        f"Best trial's RMSE {result.search.best.rmse}, holdout RMSE {result.fit.holdout_rmse}"
    )


def _collect(workspace: Workspace, args: Arguments) -> None:
    """Convert the landed feed pages into a CSV training load."""
    listings_df = collection.collect_listings(workspace, _paging(args))
    print(
        f"Wrote {listings_df.count()} listings to {workspace.training_loads.current().folder}"
    )


def _audit(workspace: Workspace, args: Arguments) -> None:
    """Quarantine failed feed pulls and count pulls by outcome."""
    _show_or_save(
        collection.audit_feed(workspace, _paging(args)).groupBy("outcome").count()
    )


def _daily(workspace: Workspace, args: Arguments) -> None:
    """Ingest, score, monitor and report on the latest batch; upsert it into the training set."""
    _show_daily_result(
        daily.run_daily(workspace, not args.no_feed, _paging(args), args.source)
    )


def _feed_days(workspace: Workspace, args: Arguments) -> None:
    """Run the daily job for each date in the landed pages, oldest first."""
    for result in daily.run_feed_days(workspace, _paging(args), args.source):
        _show_daily_result(result)


def _backfill(workspace: Workspace, args: Arguments) -> None:
    """Score, monitor and upsert the stored batches in a date range; resumes if interrupted."""
    days = backfill.run_backfill(
        workspace, args.first_day, args.last_day, args.days_per_step
    )
    print(f"Finished {len(days)} days")


def _report(workspace: Workspace, args: Arguments) -> None:
    """Write the full monitoring report for the stored predictions in a date range."""
    reporting.report_stored_days(workspace, args.first_day, args.last_day)
    print("\n".join(workspace.monitoring_reports.locations()))


def _train(workspace: Workspace, args: Arguments) -> None:
    """Tune, fit and publish the rent model."""
    options = {"remote_base": args.remote_base, "use_accumulated": not args.base_only}
    _show_training_result(
        training.run_training(
            workspace, _build_training_config(args), source=args.source, **options
        )
    )


def _train_standalone(workspace: Workspace, args: Arguments) -> None:
    """Train on the CSV loads and the base set without changing the live model."""
    result = training.run_standalone_training(
        workspace, _build_training_config(args), args.csv, args.source
    )
    _show_training_result(result)


def _train_and_score(workspace: Workspace, args: Arguments) -> None:
    """Publish a new model, then run the daily job with it."""
    result = training.run_training_then_daily(
        workspace, _build_training_config(args), _paging(args), args.source
    )
    _show_daily_result(result)


def _models(workspace: Workspace, args: Arguments) -> None:
    """Show the registered models and their pin history."""
    versions_df = workspace.registry.versions().drop("property_types", "station_names")
    _show_or_save(versions_df.orderBy("model_version", ascending=False))
    _show_or_save(workspace.registry.pins().orderBy("pinned_at", ascending=False))


def _pin(workspace: Workspace, args: Arguments) -> None:
    """Pin a training run's model as the live model, for example to roll back."""
    print(f"Model version {workspace.registry.pin(args.run_id)} is live")


def _stream(workspace: Workspace, args: Arguments) -> None:
    """Run a streaming job over the Parquet files in a landing directory."""
    STREAMS[args.name](workspace, args.landing).start(
        args.every, args.max_files
    ).awaitTermination()


def _dashboard(workspace: Workspace, args: Arguments) -> None:
    """Build all dashboard panels from the metrics table that the jobs write."""
    spark = workspace.spark
    metrics_table = workspace.metrics
    end = args.end or utc_now()
    dashboard.create_recent_view(spark, metrics_table.as_view(), end)
    recent_df = spark.table(dashboard.RECENT_VIEW)
    start = args.start or end - dashboard.DEFAULT_RANGE
    _show_or_save(
        dashboard.build_dashboard(metrics_table.read(), recent_df, start, end),
        args.save,
    )


def _import_history(workspace: Workspace, args: Arguments) -> None:
    """Import the supplied run metrics and record alerts for failures in the supplied job log."""
    tables = workspace.tables
    if tables.has("run_metrics"):
        workspace.metrics.import_rows(tables["run_metrics"])
    if tables.has("job_events"):
        workspace.job_log.file_failures(tables["job_events"])


def _expire(workspace: Workspace, args: Arguments) -> None:
    """Remove listings last seen before the retention cutoff from the training set."""
    removed_count = retention.expire_training_rows(
        workspace, args.as_of or utc_now().date(), args.months
    )
    print(f"Removed {removed_count} listings")


def _archive(workspace: Workspace, args: Arguments) -> None:
    """Move old rows of the metrics table to its archive."""
    archived_count = workspace.metrics.archive(
        args.as_of or utc_now(), timedelta(args.keep_days)
    )
    print(f"Archived {archived_count} runs")


def _reset(workspace: Workspace, args: Arguments) -> None:
    """Reset the training set to the base set."""
    workspace.training_set.reset()
    print(f"The training set has {workspace.training_set.read().count()} rows")


def _status(workspace: Workspace, args: Arguments) -> None:
    """Show training set growth and the latest runs, alerts and job attempts."""
    _show_or_save(
        history.growth(workspace.tables["training_base"], workspace.training_set.read())
    )
    _show_or_save(
        dashboard.get_latest_runs_with_total(workspace.metrics.read(), key="run_id")
    )
    _show_or_save(workspace.alerts.read().orderBy("recorded_at", ascending=False))
    _show_or_save(
        events.attempt_outcomes(workspace.job_log.read()).orderBy(
            "started_at", ascending=False
        )
    )


def _superseded(workspace: Workspace, args: Arguments) -> None:
    """List output directories that are no longer needed by any store. Nothing is deleted."""
    for directory in find_superseded_dirs(workspace.spark, workspace.folder):
        print(directory)


_JOBS: dict[Callable[[Workspace, Arguments], None], dict[str, dict]] = {
    _collect: _FEED_OPTIONS,
    _audit: _FEED_OPTIONS,
    _daily: {
        "--no-feed": {"action": "store_true", "help": "use the newest stored batch"},
        **_FEED_OPTIONS,
        **_SOURCE_OPTIONS,
    },
    _feed_days: {**_FEED_OPTIONS, **_SOURCE_OPTIONS},
    _backfill: {
        "--days-per-step": {"type": int, "default": backfill.DAYS_PER_STEP},
        **_DATE_RANGE_OPTIONS,
    },
    _report: _DATE_RANGE_OPTIONS,
    _train: {
        "--remote-base": {
            "help": "a .parquet or .csv base set to prefer to the supplied one"
        },
        "--base-only": {"action": "store_true", "help": "ignore the accumulated set"},
        **_TRAINING_OPTIONS,
        **_SOURCE_OPTIONS,
    },
    _train_standalone: {
        "--csv": {"help": "CSV files to read instead of the csv_loads table"},
        **_TRAINING_OPTIONS,
        **_SOURCE_OPTIONS,
    },
    _train_and_score: {**_TRAINING_OPTIONS, **_FEED_OPTIONS, **_SOURCE_OPTIONS},
    _models: {},
    _pin: {"run_id": {}},
    _stream: {
        "name": {"choices": STREAMS},
        "--landing": {"required": True, "help": "the folder in which files arrive"},
        "--every": {"help": "keep polling at this interval, such as '5 minutes'"},
        "--max-files": {
            "type": int,
            "help": "the most files to take in one instalment",
        },
    },
    _dashboard: {
        "--start": {
            "type": datetime.fromisoformat,
            "help": "default: a week before the end",
        },
        "--end": {"type": datetime.fromisoformat, "help": "default: now"},
        **_SAVE_OPTIONS,
    },
    _import_history: {},
    _expire: {
        "--as-of": {"type": date.fromisoformat, "help": "default: today"},
        "--months": {
            "type": int,
            "default": retention.RETENTION_MONTHS,
            "help": "the period to keep",
        },
    },
    _archive: {
        "--as-of": {"type": datetime.fromisoformat, "help": "default: now"},
        "--keep-days": {"type": int, "default": RETENTION.days},
    },
    _reset: {},
    _status: {},
    _superseded: {},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fairrent", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--input", required=True, help="the folder of input tables"
    )
    common_parser.add_argument("--spark-log-level", default="WARN")

    for job, options in _JOBS.items():
        name = job.__name__.strip("_").replace("_", "-")
        job_parser = subparsers.add_parser(
            name, parents=[common_parser], help=job.__doc__
        )
        job_parser.add_argument(
            "--output", required=True, help="the folder that the jobs write to"
        )
        for flag, kwargs in options.items():
            job_parser.add_argument(flag, **kwargs)
        job_parser.set_defaults(job=job)

    query_parser = subparsers.add_parser(
        "query", parents=[common_parser], help="Run a ready-made query."
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    for flag, kwargs in (_SAVE_OPTIONS | _TRAINING_OPTIONS).items():
        query_parser.add_argument(flag, **kwargs)
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Job exceptions propagate, so the process exits with a non-zero status."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in all_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("fairrent").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    spark.sparkContext.setLogLevel(args.spark_log_level)
    if args.command != "query":
        args.job(
            Workspace(spark, args.input, args.output, getattr(args, "pages", None)),
            args,
        )
    else:
        query = all_queries()[args.name]
        query_kwargs = (
            {"effort": _build_training_config(args)}
            if "effort" in inspect.signature(query).parameters
            else {}
        )
        _show_or_save(query(spark, args.input, **query_kwargs), args.save)
