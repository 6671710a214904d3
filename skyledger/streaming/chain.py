"""Run the pipeline end to end in a single invocation."""

from pyspark.sql import DataFrame

from skyledger.jobs.ingestion import publish_responses
from skyledger.jobs.serving import get_latest_windows
from skyledger.operators.windows import DEFAULT_RULES, SummaryRules
from skyledger.sources.tables import AppendTable
from skyledger.sources.topics import Topic
from skyledger.streaming.runs import open_run
from skyledger.streaming.summaries import summarise_topic


def run_pipeline(
    responses: DataFrame,
    topic: Topic,
    table: AppendTable,
    checkpoint: str,
    rules: SummaryRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the responses, summarise the topic from empty state and return the latest windows."""
    run = open_run(responses.sparkSession, checkpoint, reset=True, drain=True)
    publish_responses(responses, topic)
    return get_latest_windows(summarise_topic(topic, table, run, rules).current())
