"""Structured Streaming jobs: files arriving in a folder are processed exactly once.

Every job reads a file source with a fixed schema, keeps its progress in a checkpoint folder and
runs with an ``availableNow`` trigger by default (process what has arrived, then stop), so it can
be scheduled like a batch job and resumes where it stopped; pass ``trigger`` to run continuously.
"""

from lakeprep.streaming.carts import dedupe_rows, stream_carts_to_wide, stream_payment_status_counts
from lakeprep.streaming.upsert import stream_latest_versions

__all__ = [
    "dedupe_rows",
    "stream_latest_versions",
]
