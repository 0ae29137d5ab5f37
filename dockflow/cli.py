"""Run dockflow's jobs from the command line."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from dockflow.models.demand import ModelSettings, seasonal_tree_spec
from dockflow.models.tree_growth import CRITERIA
from dockflow.models.trees import CRITERION, MAX_DEPTH
from dockflow.plans import history, recommender
from dockflow.plans.backtest import RUN_TIME, backtest_morning_runs
from dockflow.plans.ingest import ingest
from dockflow.plans.replay import replay_logged_pages
from dockflow.queries.catalog import get_all_queries
from dockflow.session import build_session
from dockflow.settings import FeedConfig, SplitDates, Thresholds
from dockflow.sources.tables import create_local_dataframe, stream_table
from dockflow.storage.scratch import list_scratch_folders, scratch_job
from dockflow.storage.table import StoredTable, overwrite_table
from dockflow.streaming import snapshots as snapshot_jobs
from dockflow.streaming.alerts import SupplyAlerts
from dockflow.streaming.ingest import ArchiveIngest, PageIngest
from dockflow.streaming.rentals import HourlyRentals

CommandHandler = Callable[[SparkSession, Namespace], DataFrame]
ArgumentAdder = Callable[[ArgumentParser], object]

_SNAPSHOT_STREAM_JOBS = {
    "distinct": snapshot_jobs.DistinctSnapshots,
    "availability": snapshot_jobs.HourlyAvailability,
    "rentals": HourlyRentals,
    "last-seen": snapshot_jobs.BikesLastSeen,
    "empty-stations": snapshot_jobs.EmptyStationAlerts,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and print the first rows of its result."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("dockflow").setLevel(logging.INFO)
    spark = spark or build_session()
    with scratch_job(spark, options.command):
        options.run(spark, options).show(truncate=40)


def _run_ingest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Convert daily ZIP archives into monthly snapshot files and error logs."""
    kwargs = {"months": options.month, "resume": options.resume}
    return ingest(
        spark, options.source, options.output, _build_feed(options), **kwargs
    ).summary()


def _run_replay(spark: SparkSession, options: Namespace) -> DataFrame:
    """Reprocess pages in the ingest error logs with different repairs, keeping those that parse."""
    return replay_logged_pages(
        spark, options.source, options.output, _build_feed(options)
    )


def _run_station_hours(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build hourly rentals and availability from daily ZIP archives."""
    return history.build_station_hours(
        spark, options.source, options.output, _build_feed(options)
    )


def _run_rental_history(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build hourly rentals from monthly snapshot files."""
    return history.build_rental_history(
        spark, options.source, options.output, options.recompute
    )


def _run_availability_history(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build hourly bike and rack availability from monthly snapshot files."""
    source, output = options.source, options.output
    return history.build_availability_history(spark, source, output, options.recompute)


def _run_recommend(spark: SparkSession, options: Namespace) -> DataFrame:
    """Fit the demand models on hourly rentals or snapshots, and flag days that need bikes."""
    source_df = _read(spark, options.source)
    has_rentals = "rent_count" in source_df.columns
    job = recommender.recommend if has_rentals else recommender.recommend_from_snapshots
    tree_spec = seasonal_tree_spec(
        max_depth=options.max_depth, criterion=options.criterion
    )
    model_settings = ModelSettings(tree_spec, fallback=options.fallback)
    return job(
        source_df,
        options.output,
        _build_split_dates(options),
        _build_thresholds(options),
        model_settings,
    )


def _run_forecast(spark: SparkSession, options: Namespace) -> DataFrame:
    """Use saved models to flag supply needs for the day after the latest hourly rentals."""
    rentals = _read(spark, options.source)
    dates = _build_split_dates(options)
    thresholds = _build_thresholds(options)
    return recommender.forecast_next_day(
        rentals, options.models, options.output, dates, thresholds
    )


def _run_backtest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Backtest each test day's morning run using only the snapshots available at that time."""
    snapshots = _read(spark, options.source)
    run_time = timedelta(hours=options.run_hour)
    dates = _build_split_dates(options)
    thresholds = _build_thresholds(options)
    return backtest_morning_runs(snapshots, options.output, run_time, dates, thresholds)


def _watch_archives(spark: SparkSession, options: Namespace) -> DataFrame:
    """Ingest each new ZIP archive in a folder once."""
    job = ArchiveIngest(spark, options.output, options.source, _build_feed(options))
    return job.drain(job.polls(), options.every)


def _watch_pages(spark: SparkSession, options: Namespace) -> DataFrame:
    """Parse crawled pages from a Parquet file stream."""
    job = PageIngest(spark, options.output, _build_feed(options))
    return job.drain(stream_table(spark, options.source, "crawl_pages"), options.every)


def _watch_snapshots(spark: SparkSession, options: Namespace) -> DataFrame:
    """Incrementally update a table from a Parquet file stream of snapshots."""
    job = _SNAPSHOT_STREAM_JOBS[options.keep](spark, options.output)
    return job.drain(
        stream_table(spark, options.source, "station_snapshots"), options.every
    )


def _watch_rentals(spark: SparkSession, options: Namespace) -> DataFrame:
    """Incrementally update supply alerts from a Parquet file stream of hourly rentals."""
    job = SupplyAlerts(
        spark,
        options.output,
        options.models,
        _build_split_dates(options),
        _build_thresholds(options),
    )
    return job.drain(stream_table(spark, options.source, "rental_hours"), options.every)


def _run_query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a predefined query on a folder of Parquet tables and write its result."""
    return overwrite_table(
        get_all_queries()[options.name](spark, options.source), options.output
    )


def _list_data_folders(spark: SparkSession, options: Namespace) -> DataFrame:
    """List a stored table's data folders as CSV, marking each as current or safe to delete."""
    table = StoredTable(spark, options.source)
    rows = [(folder, True) for folder in table.folders()]
    rows += [(folder, False) for folder in table.superseded_folders()]
    folders_df = create_local_dataframe(spark, rows, "folder string, current boolean")
    folders_df.coalesce(1).write.csv(options.output, header=True)
    return folders_df


def _list_scratch_folders(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the job scratch folders in shared storage as CSV, marking those safe to delete."""
    rows = [
        (*job, job.can_expire) for job in list_scratch_folders(spark, options.source)
    ]
    schema = (
        "folder string, bytes long, state string, ended_at string, can_expire boolean"
    )
    folders_df = create_local_dataframe(spark, rows, schema)
    folders_df.coalesce(1).write.csv(options.output, header=True)
    return folders_df


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="dockflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: CommandHandler, *option_groups: ArgumentAdder
    ) -> None:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.add_argument("source", help="the folder or table to read")
        command.add_argument("output", help="the folder to write")
        for add_options in option_groups:
            add_options(command)
        command.set_defaults(run=handler, command=name)

    month_option = _make_option(
        "--month", action="append", help="only this YYYYMM; may be repeated"
    )
    resume_option = _make_option(
        "--resume", action="store_true", help="skip the finished months"
    )
    recompute_option = _make_option(
        "--recompute", action="store_true", help="replace a stored result"
    )
    models_option = _make_option(
        "--models", required=True, help="the models folder of a recommend run"
    )
    keep_option = _make_option(
        "--keep", required=True, choices=_SNAPSHOT_STREAM_JOBS, help="the table to keep"
    )
    run_hour_option = _make_option(
        "--run-hour", type=float, default=RUN_TIME / timedelta(hours=1)
    )
    query_names = sorted(get_all_queries())
    name_option = _make_option(
        "--name", required=True, choices=query_names, metavar="NAME", help="%(choices)s"
    )

    add_command("ingest", _run_ingest, _add_feed_options, month_option, resume_option)
    add_command("replay", _run_replay, _add_feed_options)
    add_command("station-hours", _run_station_hours, _add_feed_options)
    add_command("rental-history", _run_rental_history, recompute_option)
    add_command("availability-history", _run_availability_history, recompute_option)
    add_command(
        "recommend", _run_recommend, _add_recommender_options, _add_model_options
    )
    add_command("forecast", _run_forecast, models_option, _add_recommender_options)
    add_command("backtest", _run_backtest, run_hour_option, _add_recommender_options)
    add_command(
        "watch-archives", _watch_archives, _add_feed_options, _add_stream_options
    )
    add_command("watch-pages", _watch_pages, _add_feed_options, _add_stream_options)
    add_command("watch-snapshots", _watch_snapshots, keep_option, _add_stream_options)
    add_command(
        "watch-rentals",
        _watch_rentals,
        models_option,
        _add_recommender_options,
        _add_stream_options,
    )
    add_command("query", _run_query, name_option)
    add_command("folders", _list_data_folders)
    add_command("scratch", _list_scratch_folders)
    return parser


def _make_option(flag: str, **kwargs) -> ArgumentAdder:
    return lambda command: command.add_argument(flag, **kwargs)


def _add_feed_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--region", default=FeedConfig.region, help="the system to keep"
    )
    command.add_argument(
        "--variable", default=FeedConfig.variable, help="the payload's script variable"
    )
    command.add_argument(
        "--repair",
        nargs=2,
        action="append",
        metavar=("BROKEN", "FIXED"),
        help="may be repeated",
    )


def _add_recommender_options(command: ArgumentParser) -> None:
    for name, default in vars(SplitDates()).items():
        flag = "--" + name.replace("_", "-")
        command.add_argument(
            flag, type=datetime.fromisoformat, default=default, metavar="DATE"
        )
    command.add_argument("--count-threshold", type=float, default=Thresholds.count)
    command.add_argument("--pct-threshold", type=float, default=Thresholds.pct)


def _add_model_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--max-depth", type=int, default=MAX_DEPTH, help="of the seasonal trees"
    )
    command.add_argument(
        "--criterion", choices=CRITERIA, default=CRITERION, help="of their splits"
    )
    command.add_argument(
        "--fallback", action="store_true", help="score new stations as well"
    )


def _add_stream_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--every", help="keep running at this interval, such as '10 minutes'"
    )


def _build_feed(options: Namespace) -> FeedConfig:
    return FeedConfig(
        options.variable,
        options.region,
        tuple(map(tuple, options.repair or FeedConfig.repairs)),
    )


def _build_split_dates(options: Namespace) -> SplitDates:
    return SplitDates(options.train_end, options.test_start, options.test_end)


def _build_thresholds(options: Namespace) -> Thresholds:
    return Thresholds(options.count_threshold, options.pct_threshold)


def _read(spark: SparkSession, path: str) -> DataFrame:
    table = StoredTable(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)
