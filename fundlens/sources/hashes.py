"""Key-value hash sinks: upsert string fields of one named hash.

:func:`write_hash` first checks that no field repeats (a repeated field would
make retried tasks race), then hands the pairs to a store. Writes are upserts:
fields of this run are overwritten, other fields are never touched or deleted,
so a retried task or a rerun after an interrupted write converges to the same
hash.

Two stores implement :class:`HashStore`:

* :class:`RedisHashStore` sends ``HSET`` batches to a Redis server and reads
  fields back with ``HMGET``, one client per task. Host, port, password and
  database number come from ``spark.fundlens.hash.*``. The caller may pass the
  function that makes a client from them, for a cluster, a pool or a test.
* :class:`FolderHashStore` keeps a hash as versions below a shared folder: each
  upsert is one Spark write of a new ``v=<version>`` folder (committed by
  Spark's file commit protocol, so a failed write leaves no partial version),
  and a field's value is the one of its latest version. It needs no server and
  works on any file system Spark can write to.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field
from typing import Any, Callable, Iterable, Iterator, Protocol

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.sources.files import path_exists

CONF_PREFIX = "spark.fundlens.hash."


class HashStore(Protocol):
    def write(self, pairs: DataFrame, name: str, batch_size: int) -> None: ...

    def read_fields(self, fields: DataFrame, name: str) -> DataFrame:
        """``field, value``: what the hash ``name`` holds now for the ``field`` column of ``fields``."""


def _batches(rows: Iterable, size: int) -> Iterator[dict[str, str]]:
    batch: dict[str, str] = {}
    for row in rows:
        batch[row[0]] = row[1]
        if len(batch) >= size:
            yield batch
            batch = {}
    if batch:
        yield batch


def redis_client(host: str, port: int, password: str | None, db: int):
    """A client of the ``redis`` library, which only tasks need to have."""
    import redis

    return redis.Redis(host=host, port=port, password=password, db=db, decode_responses=True)


@dataclass(frozen=True)
class RedisHashStore:
    host: str
    port: int = 6379
    password: str | None = field(default=None, repr=False)
    db: int = 0
    connect: Callable[[str, int, str | None, int], Any] = redis_client

    @classmethod
    def from_conf(cls, spark: SparkSession) -> "RedisHashStore":
        host = spark.conf.get(CONF_PREFIX + "host", None)
        if not host:
            raise ValueError(f"set {CONF_PREFIX}host")
        return cls(host=host, port=int(spark.conf.get(CONF_PREFIX + "port", "6379")),
                   password=spark.conf.get(CONF_PREFIX + "password", None),
                   db=int(spark.conf.get(CONF_PREFIX + "db", "0")))

    def _client(self) -> Callable[[], Any]:
        connect, settings = self.connect, (self.host, self.port, self.password, self.db)
        return lambda: connect(*settings)

    def write(self, pairs: DataFrame, name: str, batch_size: int) -> None:
        client_of_task = self._client()

        def send(rows):
            client = client_of_task()
            try:
                for batch in _batches(rows, batch_size):
                    client.hset(name, mapping=batch)
            finally:
                client.close()

        pairs.foreachPartition(send)

    def read_fields(self, fields: DataFrame, name: str) -> DataFrame:
        client_of_task = self._client()

        def fetch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            client = client_of_task()
            try:
                for frame in frames:
                    if len(frame):
                        found = frame.assign(value=client.hmget(name, frame["field"].tolist()))
                        yield found[found["value"].notna()]
            finally:
                client.close()

        return fields.select("field").mapInPandas(fetch, "field string, value string")


@dataclass(frozen=True)
class FolderHashStore:
    """Hashes kept as committed versions below ``root``, a folder every executor can reach."""

    root: str

    def hash_folder(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def write(self, pairs: DataFrame, name: str, batch_size: int = 0) -> None:
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
        pairs.write.mode("errorifexists").json(f"{self.hash_folder(name)}/v={version}")

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """``field, value``: each field's value from its latest version (empty when none)."""
        folder = self.hash_folder(name)
        if not path_exists(spark, folder):
            return spark.createDataFrame([], "field string, value string")
        raw = spark.read.schema("field string, value string, v string").json(folder)
        w = Window.partitionBy("field").orderBy(F.col("v").desc())
        return raw.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select("field", "value")

    def read_fields(self, fields: DataFrame, name: str) -> DataFrame:
        return self.read(fields.sparkSession, name).join(fields.select("field"), "field", "left_semi")


def check_unique_fields(pairs: DataFrame, field_col: str = "field") -> None:
    """Raise when any field occurs more than once (or is NULL)."""
    if pairs.where(F.col(field_col).isNull()).limit(1).count():
        raise ValueError("a hash field is NULL; nothing was written")
    repeated = pairs.groupBy(field_col).count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise ValueError(f"hash field {repeated[0][0]!r} repeats; nothing was written")


def write_hash(pairs: DataFrame, name: str, store: HashStore, field_col: str = "field",
               value_col: str = "value", batch_size: int = 500) -> None:
    """Upsert ``(field, value)`` string pairs into the hash ``name``.

    The pairs are checked for repeated fields before anything is written; the
    store then upserts them (a Redis store ``batch_size`` fields per command).
    """
    check_unique_fields(pairs, field_col)
    rows = pairs.select(F.col(field_col).cast("string").alias("field"), F.col(value_col).cast("string").alias("value"))
    store.write(rows, name, batch_size)
