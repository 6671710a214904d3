"""Commands that publish events to the raw topic."""

from skyledger.cli.launch import JobContext, print_records
from skyledger.cli.options import (
    CHECKPOINT_OPTIONS,
    OUTPUT_OPTIONS,
    RULES_OPTIONS,
    TABLE_OPTIONS,
    TOPIC_OPTIONS,
    CommandRegistry,
    input_table_option,
    number,
    path,
    location_option,
    streaming_options,
)
from skyledger.jobs import ingestion
from skyledger.schemas import POLL_SITES
from skyledger.sources.datasets import SiteSource
from skyledger.sources.provider import (
    POLL_SECONDS,
    HttpTransport,
    RecordedTransport,
    Transport,
)
from skyledger.sources.tables import BatchKey
from skyledger.sources.topics import FolderTopic
from skyledger.streaming.chain import run_pipeline
from skyledger.streaming.collector import collect_readings
from skyledger.streaming.runs import new_run_id

command = CommandRegistry()

_POLLING_OPTIONS = [
    *input_table_option("sites", required=False),
    *location_option(
        "--location", "a place to poll instead of --sites; may be repeated"
    ),
    *path("--endpoint", "the provider's forecast URL"),
    *path("--answers", "folder for the raw answers"),
    *path(
        "--responses",
        "answer offline from this table of logged responses",
        required=False,
    ),
    *number(
        "--tasks",
        "tasks that send requests, by default one per core",
        HttpTransport.tasks,
    ),
    *TOPIC_OPTIONS,
]


@command("poll", _POLLING_OPTIONS)
def poll(launch: JobContext) -> None:
    """Poll every site once and publish the events."""
    read_sites = _build_site_source(launch)
    responses = ingestion.poll_sites(
        read_sites(),
        _build_transport(launch),
        launch.output("answers"),
        BatchKey(new_run_id(), 0),
        launch.args.endpoint,
    )
    ingestion.publish_responses(responses, launch.topic)


@command("collect", _POLLING_OPTIONS, streaming_options(POLL_SECONDS))
def collect(launch: JobContext) -> None:
    """Continuously poll each site at its configured interval and publish the events."""
    collect_readings(
        _build_site_source(launch),
        _build_transport(launch),
        launch.output("answers"),
        launch.topic,
        launch.run,
        launch.args.endpoint,
    )


@command("ingest", input_table_option("responses"), TOPIC_OPTIONS)
def ingest(launch: JobContext) -> None:
    """Publish an event for every successful logged response."""
    ingestion.publish_responses(launch.read("responses"), launch.topic)


@command("republish", input_table_option("archive"), TOPIC_OPTIONS)
def republish(launch: JobContext) -> None:
    """Backfill a topic from the archive."""
    ingestion.publish_archive(launch.read("archive"), launch.topic)


@command("sort-topic", TOPIC_OPTIONS, OUTPUT_OPTIONS)
def sort_topic(launch: JobContext) -> None:
    """Copy a topic to a folder that can be streamed in arrival order at any micro-batch size."""
    FolderTopic(launch.spark, launch.args.output).append_records(launch.topic.read())


@command(
    "chain",
    input_table_option("responses"),
    TOPIC_OPTIONS,
    TABLE_OPTIONS,
    CHECKPOINT_OPTIONS,
    RULES_OPTIONS,
)
def chain(launch: JobContext) -> None:
    """Run the full pipeline: publish events, summarise from empty state and print the history."""
    responses = launch.read("responses")
    checkpoint = launch.args.checkpoint
    print_records(
        run_pipeline(responses, launch.topic, launch.table, checkpoint, launch.rules)
    )


def _build_site_source(launch: JobContext) -> SiteSource:
    if bool(launch.args.sites) == bool(launch.args.location):
        raise SystemExit("give either --sites or --location")
    if launch.args.sites:
        return launch.read_sites
    poll_seconds = getattr(launch.args, "trigger_seconds", None)
    rows = [
        {"site_id": site_id, "lat": lat, "lon": lon, "poll_seconds": poll_seconds}
        for site_id, (lat, lon) in enumerate(launch.args.location, start=1)
    ]
    return lambda: launch.spark.createDataFrame(rows, POLL_SITES)


def _build_transport(launch: JobContext) -> Transport:
    if launch.args.responses:
        return RecordedTransport(launch.read("responses"))
    return HttpTransport(tasks=launch.args.tasks)
