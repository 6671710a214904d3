"""Builders for small test inputs. All readings and locations are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.sources.datasets import SCHEMAS, dataset_path

START = datetime(2026, 4, 18, 10, 0)


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def local_time_at(minutes: float) -> datetime:
    return at(minutes) + timedelta(hours=7)


def time_text(time: datetime) -> str:
    return time.isoformat(timespec="minutes")


def record(offset: int, minute: int, sent: float | None = None, **overrides) -> dict:
    """Build a topic record with event time ``minute``, sent at ``sent`` (default: ``minute``)."""
    event = {
        "time": time_text(at(minute)),
        "temperature": 20.0,
        "windspeed": 3.0,
        "location": {"lat": 1.0, "lon": 2.0},
        **overrides,
    }
    return {
        "record_partition": 0,
        "record_offset": offset,
        "record_ts": at(minute if sent is None else sent),
        "record_value": json.dumps(event).encode(),
    }


def make_archive_rows(readings: list[dict]) -> list[dict]:
    """Build archive rows with sequential IDs and a default site, temperature and wind speed."""
    defaults = {"site_id": 1, "temperature": 20.0, "windspeed": 3.0}
    return [
        {"reading_id": n, **defaults, **reading} for n, reading in enumerate(readings)
    ]


def write_rows(path: Path | str, name: str, rows: list[dict]) -> None:
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name])), path)


def write_table(data_dir: Path, name: str, rows: list[dict]) -> None:
    write_rows(dataset_path(str(data_dir), name), name, rows)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(dataset_path(data_dir, name)).to_pylist()
