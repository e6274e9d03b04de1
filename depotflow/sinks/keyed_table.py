"""A table with one current row per key, kept up to date batch by batch.

Rows are dealt to buckets by a hash of their key. A bucket has a base and the changes since, both as Parquet
folders. A batch adds its rows as changes to the buckets that it touches and leaves all others alone. Once a
bucket's changes outweigh its base, or there are many of them, it gets a new base. So reading costs
at most about twice as much as reading the base, however many batches there were, and a row is rewritten only
now and then.

Which folders count is noted last, in one small file for each batch. A batch that was broken off, or comes again
after a restart, starts from the state before it and so changes nothing twice.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.sources.tables import read_if_present

#: A bucket gets a new base when it has more changes than this, or when they hold more rows than the base.
MOST_CHANGES = 8


class Part(NamedTuple):
    """Rows of one bucket in one folder."""

    bucket: int
    folder: str
    row_count: int


class KeyedTable:
    """The table at ``path``, whose rows ``resolve`` brings down to one per key.

    ``resolve`` must give the same for rows of several batches as for what it made of each batch. ``schema``
    describes its result. One task rewrites one bucket, so a large table needs many; their number must stay the same
    for a table.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], resolve: Callable[[DataFrame], DataFrame],
                 schema: str, buckets: int = 16):
        self.spark, self.path, self.resolve, self.schema, self.buckets = spark, path.rstrip("/"), resolve, schema, buckets
        self.latest: tuple[int, dict[int, list[Part]]] | None = None  # the last batch merged here, and the parts after it
        self.bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int").alias("bucket")

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Merge the rows of one batch. Batches are numbered upwards from 0; one that comes again replaces itself."""
        known = self.latest and self.latest[0] == batch_id - 1
        parts = self.latest[1] if known else self.parts(before=batch_id)
        self.latest = None
        for new in self._write(rows):
            parts[new.bucket].append(new)
        heavy = [bucket for bucket, (base, *changes) in parts.items() if len(changes) > MOST_CHANGES
                 or sum(part.row_count for part in changes) > base.row_count]
        if heavy:
            for new in self._write(self._read([part for bucket in heavy for part in parts[bucket]])):
                parts[new.bucket] = [new]
        entries = [(*part, place) for held in parts.values() for place, part in enumerate(held)]
        self.spark.createDataFrame(entries, "bucket int, folder string, row_count long, place int").coalesce(1).write.mode(
            "overwrite").parquet(f"{self.path}/state/batch={batch_id}")
        self.latest = batch_id, parts

    def read(self) -> DataFrame:
        """One row per key. Buckets without changes are read as they are."""
        held = list(self.parts().values())
        whole = self._read([parts[0] for parts in held if len(parts) == 1])
        changed = [part for parts in held if len(parts) > 1 for part in parts]
        return whole.unionByName(self.resolve(self._read(changed))) if changed else whole

    def parts(self, before: int | None = None) -> dict[int, list[Part]]:
        """The base and the changes of each bucket after the latest batch, or after the latest one before a batch."""
        found: dict[int, list[Part]] = defaultdict(list)
        states = read_if_present(self.spark, f"{self.path}/state")
        if states is not None:
            states = states if before is None else states.filter(F.col("batch") < before)
            last = states.agg(F.max("batch")).first()[0]
            for row in states.filter(F.col("batch") == F.lit(last)).orderBy("place").collect():
                found[row["bucket"]].append(Part(row["bucket"], row["folder"], row["row_count"]))
        return found

    def _write(self, rows: DataFrame) -> list[Part]:
        """Write rows, resolved, to a new folder; returns its part of each bucket."""
        folder = f"parts/{uuid.uuid4().hex}"
        self.resolve(rows).withColumn("bucket", self.bucket).repartitionById(self.buckets, F.col("bucket")).write.partitionBy(
            "bucket").parquet(f"{self.path}/{folder}")
        written = self.spark.read.schema(f"{self.schema}, bucket int").parquet(f"{self.path}/{folder}")
        return [Part(row["bucket"], folder, row["count"]) for row in written.groupBy("bucket").count().collect()]

    def _read(self, parts: list[Part]) -> DataFrame:
        buckets = defaultdict(list)
        for part in parts:
            buckets[part.folder].append(part.bucket)
        found = [self.spark.read.schema(f"{self.schema}, bucket int").parquet(f"{self.path}/{folder}").filter(
            F.col("bucket").isin(numbers)).drop("bucket") for folder, numbers in buckets.items()]
        return reduce(DataFrame.unionByName, found) if found else self.spark.createDataFrame([], self.schema)
