"""Sources: topics read as record frames, the ledger, the commit log, the key-value log."""

from roundhouse.sources.topics import (
    distinct_records, read_records, read_records_stream, read_topic, read_topics)
from roundhouse.sources.tables import read_table

__all__ = ["distinct_records", "read_records", "read_records_stream", "read_topic",
           "read_topics", "read_table"]
