"""Stateless consumers that forward every record to an output."""

from pyspark.sql import DataFrame

from skyledger.operators.events import (
    ARRIVAL_ORDER,
    LABEL_FIELDS,
    extract_raw_payloads,
    validate_events,
)
from skyledger.operators.windows import DEFAULT_RULES, SummaryRules, process_readings
from skyledger.scratch import persisted
from skyledger.sources.tables import BatchKey, BatchOutput
from skyledger.sources.topics import Topic
from skyledger.streaming.runs import Sink, StreamRun, print_rows


def write_payloads(topic: Topic, output: BatchOutput, run: StreamRun) -> DataFrame:
    """Write every raw payload with its partition and offset, and return the rows written so far."""
    payloads = extract_raw_payloads(topic.read_stream())
    run.execute({"payloads": Sink(payloads, "append", output.write)})
    return output.read(payloads.schema, run.run_id)


def show_payloads(topic: Topic, run: StreamRun) -> None:
    """Print every payload with its partition and offset."""
    run.execute(
        {
            "console": Sink(
                extract_raw_payloads(topic.read_stream()), "append", print_rows
            )
        }
    )


def route_events(
    topic: Topic,
    processed: BatchOutput,
    dead_letters: BatchOutput,
    run: StreamRun,
    rules: SummaryRules = DEFAULT_RULES,
) -> tuple[DataFrame, DataFrame]:
    """Route each record to either the processed or dead-letter output, and return both so far.

    Accepted readings are enriched with local time and labels. Rejected records keep their raw
    payload and a reject reason for inspection and replay. The topic is read and parsed only once.
    """
    # Keep the raw payload only for rejected records to reduce the size of the cached batch.
    events = validate_events(
        topic.read_stream(), "winddirection", *LABEL_FIELDS
    ).selectExpr(
        "* EXCEPT (record_value, record_key, topic, time_text)",
        "if(reject_reason IS NULL, NULL, record_value) AS record_value",
    )

    def process_accepted(df: DataFrame) -> DataFrame:
        return process_readings(df.where("reject_reason IS NULL"), rules)

    def select_rejected(df: DataFrame) -> DataFrame:
        rejected = df.where("reject_reason IS NOT NULL")
        return rejected.select(*ARRIVAL_ORDER, "record_value", "reject_reason")

    def route_batch(batch_df: DataFrame, batch: BatchKey) -> None:
        with persisted(batch_df):
            processed.write(process_accepted(batch_df), batch)
            dead_letters.write(select_rejected(batch_df), batch)

    run.execute({"routes": Sink(events, "append", route_batch)})
    return (
        processed.read(process_accepted(events).schema, run.run_id),
        dead_letters.read(select_rejected(events).schema, run.run_id),
    )
