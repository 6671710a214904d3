"""CLI commands for serving data and running reports."""

import inspect
import json
import logging

from pyspark.sql import functions as F

from skyledger.analytics import forecasts
from skyledger.cli.launch import JobContext, print_records
from skyledger.cli.options import (
    OUTPUT_OPTIONS,
    RESULT_OPTIONS,
    TABLE_OPTIONS,
    TARGET_OPTIONS,
    CommandRegistry,
    input_table_option,
    number,
    option,
    path,
    utc_time_option,
)
from skyledger.jobs import serving
from skyledger.jobs.upkeep import summary_log
from skyledger.plans.catalog import named_queries
from skyledger.streaming.upserts import live_site_windows

logger = logging.getLogger(__name__)
command = CommandRegistry()


@command("latest", TABLE_OPTIONS, number("--count", "rows", serving.LATEST_ROWS))
def latest(launch: JobContext) -> None:
    """Print the most recent stored summaries by window end, as JSON."""
    print_records(serving.get_latest_rows(launch.served, launch.args.count))


@command("history", TABLE_OPTIONS, number("--count", "rows", serving.HISTORY_ROWS))
def history(launch: JobContext) -> None:
    """Print the most recent stored summaries by window start, as JSON."""
    print_records(serving.get_history_rows(launch.served, launch.args.count))


@command("current", TABLE_OPTIONS, RESULT_OPTIONS)
def current(launch: JobContext) -> None:
    """List each window's latest revision, flagging those that legacy rows make ambiguous."""
    launch.deliver(summary_log(launch.table).current_with_status())


@command(
    "latest-by-site",
    TARGET_OPTIONS,
    input_table_option("sites"),
    number("--count", "windows per site", serving.LATEST_ROWS),
    RESULT_OPTIONS,
)
def latest_by_site(launch: JobContext) -> None:
    """List every site's newest windows in the table that summarise-sites keeps."""
    windows = live_site_windows(launch.spark, launch.args.target).read()
    launch.deliver(
        serving.get_latest_site_windows(windows, launch.read_sites(), launch.args.count)
    )


@command("export", TABLE_OPTIONS, OUTPUT_OPTIONS)
def export(launch: JobContext) -> None:
    """Export the full aggregate table as JSON Lines."""
    serving.export_records(
        launch.served.read(serving.SERVING_SCHEMA), launch.args.output
    )


@command("health", TABLE_OPTIONS)
def health(launch: JobContext) -> None:
    """Print the aggregate table's health status as JSON; exit non-zero if it is unreadable."""
    try:
        latest_end = (
            serving.get_latest_rows(launch.served, 1)
            .agg(F.max("window_end"))
            .first()[0]
        )
    except Exception:
        # A health check must report a status for any database or file error.
        logger.exception("the aggregate table cannot be read")
        print(json.dumps({"healthy": False}))
        raise SystemExit(1) from None
    print(
        json.dumps(
            {
                "healthy": True,
                "newest_window_end": latest_end and latest_end.isoformat(),
            }
        )
    )


@command(
    "forecast",
    input_table_option("archive"),
    input_table_option("sites"),
    RESULT_OPTIONS,
)
def forecast(launch: JobContext) -> None:
    """Forecast temperature and rain from each site's latest observation."""
    launch.deliver(
        forecasts.generate_latest_forecasts(launch.read("archive"), launch.read_sites())
    )


@command(
    "backtest",
    input_table_option("archive"),
    input_table_option("sites"),
    utc_time_option("--cutoff", "end of the training data"),
    RESULT_OPTIONS,
)
def backtest(launch: JobContext) -> None:
    """Train the forecast models on data up to a cutoff and evaluate them on each later day."""
    archive = launch.read("archive")
    sites = launch.read_sites()
    launch.deliver(forecasts.backtest_models(archive, sites, launch.args.cutoff))


@command("queries")
def queries(_: JobContext) -> None:
    """List the named queries."""
    for name, query_fn in named_queries().items():
        print(f"{name}: {inspect.getdoc(query_fn)}")


@command(
    "query",
    option("name", "as listed by 'queries'", choices=named_queries(), metavar="NAME"),
    path("--data", "folder of input tables"),
    RESULT_OPTIONS,
)
def query(launch: JobContext) -> None:
    """Run a named query against a data directory."""
    launch.deliver(named_queries()[launch.args.name](launch.spark, launch.args.data))
