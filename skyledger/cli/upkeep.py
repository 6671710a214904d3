"""CLI commands for building and maintaining stored tables."""

from skyledger.cli.launch import JobContext
from skyledger.cli.options import (
    RULES_OPTIONS,
    TABLE_OPTIONS,
    TARGET_OPTIONS,
    TOPIC_OPTIONS,
    CommandRegistry,
    input_table_option,
    path,
    utc_time_option,
)
from skyledger.jobs import archive, upkeep
from skyledger.schemas import WINDOW_SUMMARIES
from skyledger.sources.snapshots import SnapshotTable
from skyledger.sources.tables import ParquetTable, with_batch_key

command = CommandRegistry()


@command("load", TABLE_OPTIONS, input_table_option("summaries", required=False))
def load(launch: JobContext) -> None:
    """Create the aggregate table if it does not exist, and append --summaries, if given."""
    launch.table.create_if_absent(with_batch_key(WINDOW_SUMMARIES))
    if launch.args.summaries:
        upkeep.load_summaries(launch.read("summaries"), launch.table)


@command("upgrade", TABLE_OPTIONS)
def upgrade(launch: JobContext) -> None:
    """Add a batch key to a nine-column aggregate table to order new revisions. No rows change."""
    launch.table.add_batch_key()


@command(
    "quality-control",
    input_table_option("archive"),
    TARGET_OPTIONS,
    path("--quarantine", "folder of the table of rejected readings"),
    RULES_OPTIONS,
)
def quality_control(launch: JobContext) -> None:
    """Write clean archive readings to --target and rejected ones, with reasons, to --quarantine."""
    quarantine = SnapshotTable(launch.spark, launch.args.quarantine)
    archive.run_quality_control(
        launch.read("archive"), launch.target(), quarantine, launch.rules
    )


@command(
    "expire",
    input_table_option("archive", required=False),
    TARGET_OPTIONS,
    path("--expired", "folder of the table of daily summaries"),
    utc_time_option("--cutoff", "fetch time before which readings expire"),
    RULES_OPTIONS,
)
def expire(launch: JobContext) -> None:
    """Roll up expired readings in --target into daily summaries; list the directories to delete.

    A new store is seeded from --archive.
    """
    store = launch.target(archive.archive_store)
    if launch.args.archive and not store.exists():
        archive.load_store(launch.read("archive"), store)
    summaries = archive.expired_summary_table(launch.spark, launch.args.expired)
    for expired_dir in archive.expire_readings(
        store, summaries, launch.args.cutoff, launch.rules
    ):
        print(expired_dir)


@command("backfill", input_table_option("archive"), TARGET_OPTIONS, RULES_OPTIONS)
def backfill(launch: JobContext) -> None:
    """Backfill summaries from the archive, overwriting the local date partitions it covers."""
    upkeep.backfill_windows(
        launch.read("archive"), launch.target(ParquetTable), launch.rules
    )


@command("compact", input_table_option("log"), TARGET_OPTIONS)
def compact(launch: JobContext) -> None:
    """Compact the per-site revision log to one row per site and window."""
    upkeep.compact_log(launch.read("log"), launch.target(upkeep.site_window_table))


@command(
    "repair",
    TABLE_OPTIONS,
    input_table_option("archive"),
    TARGET_OPTIONS,
    RULES_OPTIONS,
)
def repair(launch: JobContext) -> None:
    """Write a copy of the aggregate table, recomputing every window covered by the archive."""
    stored = launch.served.read(WINDOW_SUMMARIES)
    upkeep.repair_windows(stored, launch.read("archive"), launch.target(), launch.rules)


@command(
    "merge",
    input_table_option("archive"),
    TOPIC_OPTIONS,
    input_table_option("sites"),
    TARGET_OPTIONS,
)
def merge(launch: JobContext) -> None:
    """Merge the topic into an observations table. A new table is seeded from the archive."""
    table = launch.target(upkeep.observation_table)
    if not table.exists():
        upkeep.load_observations(launch.read("archive"), table)
    upkeep.merge_readings(launch.topic.read(), launch.read_sites(), table)
