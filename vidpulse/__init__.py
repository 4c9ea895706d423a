"""Spark analytics for daily snapshots of a video service's search, channel and upload data.

The flow is landing -> bronze -> silver -> gold:

* ``sources``    reads and writes tables, JSON envelopes, CSV exports and catalog tables.
* ``functions``  column expressions: snapshot-name parsing, strict casts, date arithmetic.
* ``operators``  DataFrame -> DataFrame building blocks (ingest, flatten, gold marts, acquisition).
* ``plans``      end-to-end jobs that take a folder of input tables and return a result.
* ``streaming``  Structured Streaming ingest of landing files into silver.
"""

from vidpulse.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
