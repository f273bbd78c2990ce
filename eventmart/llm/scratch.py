"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventmart.session import new_run_folder


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write a frame as Parquet in the session's shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a re-run.
    """
    path = new_run_folder(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
