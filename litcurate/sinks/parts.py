"""Versioned outputs stored as numbered part directories that are immutable once committed.

Each write goes to a new subdirectory `part=RUN-ATTEMPT-KIND` and is committed only when Spark
writes its `_SUCCESS` marker. A `full` part replaces all earlier runs, an `add` part appends to
them, and a later attempt at the same run supersedes the earlier attempt. As a result, readers
never see partial writes, a job can read the output it is replacing, and nothing has to be
deleted. Concurrent writers to the same output are not supported.
"""

import json
import math
import re
from typing import Any, NamedTuple

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from litcurate.filesystem import list_child_names, exists, read_text, touch, write_text

PART_COLUMN = "part"
FULL_KIND = "full"
APPEND_KIND = "add"

_SUCCESS_MARKER = "_SUCCESS"
_METADATA_FILE = "note.json"
_PART_NAME_PATTERN = re.compile(
    rf"{PART_COLUMN}=([0-9]+)-([0-9]+)-({FULL_KIND}|{APPEND_KIND})"
)


class Part(NamedTuple):
    """A single write attempt to an output."""

    run: int
    attempt: int
    kind: str
    path: str

    @property
    def name(self) -> str:
        """The value of the `PART_COLUMN` partition column for this part."""
        return self.path.rpartition("=")[2]


def _list_parts_newest_first(spark: SparkSession, output_path: str) -> list[Part]:
    matches = filter(
        None, map(_PART_NAME_PATTERN.fullmatch, list_child_names(spark, output_path))
    )
    parts = [
        Part(int(match[1]), int(match[2]), match[3], f"{output_path}/{match[0]}")
        for match in matches
    ]
    return sorted(parts, reverse=True)


def _is_complete(spark: SparkSession, part: Part) -> bool:
    return exists(spark, f"{part.path}/{_SUCCESS_MARKER}")


def list_active_parts(
    spark: SparkSession, output_path: str, through: int | None = None
) -> list[Part]:
    """List an output's active parts, oldest first, optionally as of run `through` (inclusive)."""
    active_parts = []
    run_upper_bound = math.inf if through is None else through + 1
    for part in _list_parts_newest_first(spark, output_path):
        if part.run < run_upper_bound and _is_complete(spark, part):
            active_parts.append(part)
            run_upper_bound = part.run if part.kind == APPEND_KIND else 0
    return active_parts[::-1]


def get_current_part_path(spark: SparkSession, output_path: str) -> str:
    """Return the path of the latest committed part of an overwrite-only output."""
    active_parts = list_active_parts(spark, output_path)
    if not active_parts:
        raise FileNotFoundError(f"nothing complete has been written to {output_path}")
    if len(active_parts) > 1:
        raise ValueError(
            f"{output_path} is kept in several parts; read it through its store's class"
        )
    return active_parts[0].path


def list_superseded_parts(spark: SparkSession, output_path: str) -> list[str]:
    """List the paths of older parts that the current version of an output no longer needs."""
    active_parts = list_active_parts(spark, output_path)
    older_parts = [
        part
        for part in _list_parts_newest_first(spark, output_path)
        if active_parts and part < active_parts[-1]
    ]
    return sorted(part.path for part in older_parts if part not in active_parts)


def last_run(spark: SparkSession, output_path: str) -> int:
    """Return the latest committed run number, or 0 if there is none."""
    return next(
        (
            part.run
            for part in _list_parts_newest_first(spark, output_path)
            if _is_complete(spark, part)
        ),
        0,
    )


def next_part_path(
    spark: SparkSession, output_path: str, kind: str, run: int | None = None
) -> str:
    """Return the path for the next attempt at `run`, which defaults to the last run plus one."""
    if run is None:
        run = last_run(spark, output_path) + 1
    attempts = [
        part.attempt
        for part in _list_parts_newest_first(spark, output_path)
        if part.run == run
    ]
    return f"{output_path}/{PART_COLUMN}={run:08d}-{max(attempts, default=0) + 1:03d}-{kind}"


def part_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates the `_SUCCESS` marker even if the cluster disables it."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def mark_complete(spark: SparkSession, part_path: str) -> None:
    """Commit a part that was not written by `part_writer` by creating its `_SUCCESS` marker."""
    touch(spark, f"{part_path}/{_SUCCESS_MARKER}")


def write_metadata(spark: SparkSession, output_path: str, value: Any) -> None:
    """Write a small JSON value as the new version of an output."""
    part_path = next_part_path(spark, output_path, FULL_KIND)
    write_text(spark, f"{part_path}/{_METADATA_FILE}", json.dumps(value))
    mark_complete(spark, part_path)


def read_metadata(spark: SparkSession, output_path: str) -> Any:
    """Return the latest value written by `write_metadata`, or None if there is none."""
    active_parts = list_active_parts(spark, output_path)
    return (
        json.loads(read_text(spark, f"{active_parts[-1].path}/{_METADATA_FILE}"))
        if active_parts
        else None
    )


def save_model(spark: SparkSession, model: MLWritable, output_path: str) -> None:
    """Save a fitted model as the new version of an output."""
    part_path = next_part_path(spark, output_path, FULL_KIND)
    model.save(part_path)
    mark_complete(spark, part_path)
