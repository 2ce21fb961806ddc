"""JSON state stored alongside a table, and tracking of the source partitions a derived table has processed."""

import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.sinks.partitioned import DAY_COLUMN
from salesflow.storage import exists, read_text, write_text


class State:
    """A JSON object stored in a folder. Writes alternate between two files, so readers always find a complete one."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.spark = spark
        self._files = [f"{folder}/_{name}.{slot}.json" for slot in range(2)]

    def read(self) -> dict[str, Any]:
        """Return the latest state, or an empty dict if none has been written."""
        return self._newest()[1]

    def write(self, state: Mapping[str, Any]) -> None:
        """Replace the state."""
        version = self._newest()[0] + 1
        write_text(self.spark, self._files[version % 2], json.dumps([version, state]))

    def _newest(self) -> list:
        versioned_states = (
            json.loads(read_text(self.spark, file))
            for file in self._files
            if exists(self.spark, file)
        )
        return max(versioned_states, default=[0, {}])


class LoadBatch(NamedTuple):
    """A batch of staged rows to merge.

    Rows previously merged from the ``replaced`` days are stale and must be recomputed from ``history``.
    """

    rows: DataFrame
    replaced: tuple[date, ...] = ()
    history: DataFrame | None = None


@contextmanager
def due_loads(
    merged: State, staged: Mapping[str, DataFrame], through: date | None = None
) -> Iterator[dict[str, LoadBatch]]:
    """Yield batches for the ``staged`` tables with new, overwritten or deleted partitions up to ``through``.

    Every write generates new file names, so a partition's file names serve as its fingerprint. Fingerprints are
    committed to ``merged`` when the block succeeds. If it fails, the pending days may be partially merged, so
    the next call treats them as replaced.
    """
    checkpoint = defaultdict(dict, merged.read())
    batches, pending = {}, {}
    for name, staged_df in staged.items():
        fingerprints = _fingerprint_partitions(staged_df)
        days = sorted(
            day
            for day in {*fingerprints, *checkpoint[name]}
            if day <= str(through or date.max)
        )
        pending[name] = {
            day: fingerprints.get(day)
            for day in days
            if fingerprints.get(day) != checkpoint[name].get(day)
        }
        if pending[name]:
            replaced_days = tuple(
                date.fromisoformat(day)
                for day in pending[name]
                if day in checkpoint[name]
            )
            batches[name] = LoadBatch(
                staged_df.filter(
                    F.col(DAY_COLUMN).isin(*map(date.fromisoformat, pending[name]))
                ),
                replaced_days,
                staged_df,
            )
    if batches:
        merged.write(
            {
                name: checkpoint[name] | dict.fromkeys(pending[name], "begun")
                for name in staged
            }
        )
    yield batches
    if batches:
        merged.write({name: checkpoint[name] | pending[name] for name in staged})


def _fingerprint_partitions(df: DataFrame) -> dict[str, str]:
    digests = defaultdict(hashlib.sha256)
    for day, filename in sorted(
        re.search(rf"/{DAY_COLUMN}=([^/]+)/([^/]+)$", file).groups()
        for file in df.inputFiles()
    ):
        digests[day].update(filename.encode())
    return {day: digest.hexdigest()[:16] for day, digest in digests.items()}
