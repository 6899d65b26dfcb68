"""Builders for small test tables. All accounts, places and texts are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from statustide.sources.topics import Backlog

START_TIME = datetime(2023, 11, 4, tzinfo=timezone.utc)

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_FLAG = pa.bool_()
_TIME = pa.timestamp("us", "UTC")
_RECORD_SCHEMA = pa.schema(
    {
        "msg_offset": _LONG,
        "msg_partition": _LONG,
        "topic": _TEXT,
        "msg_time": _TIME,
        "msg_key": _TEXT,
        "msg_value": pa.binary(),
    }
)
_AUTHOR_TYPE = pa.struct(
    {
        **dict.fromkeys(
            ["id", "name", "screen_name", "location", "description"], _TEXT
        ),
        **dict.fromkeys(
            ["followers_count", "friends_count", "statuses_count", "utc_offset"], _INT
        ),
        "verified": _FLAG,
    }
)
_ARCHIVE_SCHEMA = pa.schema(
    {
        "capture_id": _LONG,
        "captured_at": _TIME,
        "created_at": _LONG,
        **dict.fromkeys(
            ["status_id", "text", "source", "lang", "in_reply_to_status_id"], _TEXT
        ),
        "retweet": _FLAG,
        "favorite_count": _INT,
        "retweet_count": _INT,
        "author": _AUTHOR_TYPE,
        "hashtags": pa.list_(pa.struct({"text": _TEXT})),
        "mentions": pa.list_(pa.struct({"id": _TEXT, "screen_name": _TEXT})),
        "geo_location": pa.struct(
            {"latitude": pa.float32(), "longitude": pa.float32()}
        ),
        "place": pa.struct({"country_code": _TEXT}),
    }
)


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` after ``START_TIME``."""
    return START_TIME + timedelta(hours=hours)


def epoch_millis(hours: float) -> int:
    """Return the timestamp ``hours`` after ``START_TIME`` in epoch milliseconds."""
    return round(at(hours).timestamp() * 1000)


def record(value: dict | bytes | None, arrival: float = 0, **fields) -> dict:
    """Build a topic record from a payload dict or raw bytes."""
    encoded = (
        json.dumps({"payload": value}).encode() if isinstance(value, dict) else value
    )
    return {
        "msg_partition": 0,
        "topic": "test",
        "msg_time": at(arrival),
        "msg_value": encoded,
        **fields,
    }


def message(
    posted: float = 0,
    arrival: float | None = None,
    author_id: str = "1",
    tags: Iterable[str | None] = (),
    **payload,
) -> dict:
    """Build a topic record with a valid status. The arrival time defaults to the posting time."""
    status = {
        "CreatedAt": epoch_millis(posted),
        "Id": "1",
        "Text": "hello",
        "Lang": "en",
        "User": {"Id": author_id},
        "HashtagEntities": [{"Text": tag} for tag in tags],
        **payload,
    }
    return record(status, posted if arrival is None else arrival)


def make_archive_row(
    posted: float = 0, author_id: str | None = "1", tags: Iterable[str] = (), **fields
) -> dict:
    """Build a valid archive row. ``write_tables`` defaults its capture id and status id to its row index."""
    return {
        "captured_at": at(posted),
        "created_at": epoch_millis(posted),
        "text": "hello",
        "lang": "en",
        "retweet": False,
        "author": {"id": author_id},
        "hashtags": [{"text": tag} for tag in tags],
        **fields,
    }


def write_log(path: Path, records: Iterable[dict], first_offset: int = 0) -> str:
    """Write records to a Parquet topic log, assigning sequential offsets to those without one."""
    path.parent.mkdir(parents=True, exist_ok=True)
    rows = [
        {"msg_offset": offset, **row}
        for offset, row in enumerate(records, first_offset)
    ]
    pq.write_table(pa.Table.from_pylist(rows, _RECORD_SCHEMA), path)
    return str(path)


class GrowingLog:
    """A topic log directory that tests append files to between job runs."""

    def __init__(self, folder: Path) -> None:
        self.folder, self.records = folder, 0

    def append(self, *records: dict) -> Backlog:
        """Append records and return the full log as a topic."""
        write_log(self.folder / f"{self.records}.parquet", records, self.records)
        self.records += len(records)
        return Backlog(str(self.folder))


def remove_last_commit(directory: str) -> None:
    """Delete each checkpoint's latest commit to simulate a crash after the last write, so the batch is replayed."""
    for commits_dir in Path(directory).glob("checkpoint/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def write_tables(folder: Path, archive=(), topic=(), deletions=(), ratings=()) -> str:
    """Write all input tables to ``folder`` and return its path."""
    write_log(folder / "status_topic.parquet", topic)
    write_log(folder / "deletion_topic.parquet", deletions)
    archive_rows = [
        {"capture_id": index, "status_id": str(index), **row}
        for index, row in enumerate(archive)
    ]
    rating_schema = pa.schema(
        dict.fromkeys(["status_id", "annotator", "sentiment"], _TEXT)
    )
    rating_rows = [dict(zip(rating_schema.names, row)) for row in ratings]
    tables = {
        "status_archive": pa.Table.from_pylist(archive_rows, _ARCHIVE_SCHEMA),
        "sentiment_labels": pa.Table.from_pylist(rating_rows, rating_schema),
        "language_names": pa.table(
            {
                "lang": ["en", "es", "cy"],
                "language_name": ["English", "Spanish", "Welsh"],
            }
        ),
        "stop_words": pa.table({"word": ["the", "of", "a"]}),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
