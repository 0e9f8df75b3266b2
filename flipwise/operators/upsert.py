"""Keep the latest row per key, and merge batches into a current-state table.

Keeping, per key, the row with the greatest ordering value is commutative,
associative and idempotent, so merging batches in any order, any number of
times (a replay after a failure included) gives the same table.  The
current-state table holds its rows in buckets by key.  It is a folder of
immutable buckets, numbered one-line manifests that name each bucket's current
folder, and a log of micro-batch updates that readers merge in.  The manifest
with the highest number counts.  A merge writes the buckets it touches anew and
then one more manifest; nothing is replaced or deleted, so a reader never sees a
half-written table and a stop at any point loses nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Rows tied on the whole order must be identical (copies); any one is kept.
    """
    key, cols = list(key), df.columns
    others = [c for c in cols if c not in key]
    best = df.groupBy(*key).agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_r"))
    return best.select(*key, "_r.*").select(*cols)


MANIFEST = "number long, buckets map<string, string>, upto long"


class CurrentTable:
    """A table holding the latest row per key.

    Two ways to update it:

    * :meth:`merge` folds a batch into the buckets that its keys fall into (batch jobs);
    * :meth:`append` writes only a micro-batch's rows to ``log/batch_id=N``
      (overwritten if the batch is replayed), and :meth:`read` merges the
      buckets with the log.  :meth:`compact` folds the log into the buckets
      now and then, so a stream writes work proportional to its batches, not to
      the whole table.

    The latest-row merge is idempotent and order-free, so a log batch that is
    also inside the buckets, or a replayed batch, changes nothing.

    ``buckets`` is fixed when the table is first written: take so many that one
    bucket is a few files.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: Sequence[str],
                 order: Sequence[str], buckets: int = 32):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.key, self.order, self.buckets = list(key), list(order), buckets

    def combine(self, rows: DataFrame) -> DataFrame:
        """The table's rows, made of rows of the table and of updates; all rows of a key come together."""
        return latest_per_key(rows, self.key, self.order)

    @property
    def _manifests(self) -> str:
        return f"{self.path}/manifests"

    @property
    def _log(self) -> str:
        return f"{self.path}/log"

    def _latest(self) -> tuple[int, dict[str, str], int]:
        """Number of the manifest that counts, each bucket's folder, and the last log batch in them."""
        try:
            row = self.spark.read.schema(MANIFEST).json(self._manifests).orderBy(F.desc("number")).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            row = None
        return tuple(row) if row else (0, {}, -1)

    def _record(self, buckets: dict[str, str], upto: int) -> None:
        """Make complete buckets the current ones."""
        row = [(self._latest()[0] + 1, buckets, upto)]
        self.spark.createDataFrame(row, MANIFEST).coalesce(1).write.mode("append").json(self._manifests)

    def _rows(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def _log_rows(self, after: int, upto: int | None = None) -> DataFrame | None:
        log_schema = T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])
        try:
            log = self.spark.read.schema(log_schema).parquet(self._log).where(F.col("batch_id") > after)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return (log if upto is None else log.where(F.col("batch_id") <= upto)).drop("batch_id")

    def read(self) -> DataFrame:
        _, buckets, upto = self._latest()
        log = self._log_rows(upto)
        rows = self._rows(buckets.values())
        return rows if log is None else self.combine(rows.unionByName(log))

    def _fold(self, updates: DataFrame, upto: int) -> None:
        """Write the buckets of the updates' keys anew, and leave all others as they are."""
        bucket = F.pmod(F.xxhash64(self.key[0]), F.lit(self.buckets)).cast("int")
        touched = [str(r[0]) for r in updates.select(bucket).distinct().collect()]
        current, version = self._latest()[1], f"v-{uuid.uuid4().hex}"
        rows = self.combine(self._rows(current[b] for b in touched if b in current).unionByName(updates))
        # files of a useful size, whatever the number of buckets and rows
        rows.withColumn("_bucket", bucket).hint("rebalance", F.col("_bucket")).write.partitionBy("_bucket").parquet(f"{self.path}/{version}")
        self._record(current | {b: f"{version}/_bucket={b}" for b in touched}, upto)

    def merge(self, updates: DataFrame) -> None:
        """Merge ``updates`` (same columns) into the table."""
        self._fold(updates.select(*self.schema.fieldNames()), self._latest()[2])

    def append(self, updates: DataFrame, batch_id: int) -> None:
        """Record one micro-batch's rows in the log (idempotent per batch)."""
        rows = self.combine(updates.select(*self.schema.fieldNames()))
        rows.write.mode("overwrite").parquet(f"{self._log}/batch_id={int(batch_id)}")

    def compact(self, upto: int) -> None:
        """Fold every log batch up to ``upto`` into the buckets."""
        done = self._latest()[2]
        log = self._log_rows(done, upto)
        if log is not None:
            self._fold(log, max(upto, done))


class PublishedTable:
    """A table replaced as a whole (a small report), readable at any time.

    Each publication is written to its own folder and then becomes current by
    a manifest, like :class:`CurrentTable`.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self._t = CurrentTable(spark, path, schema, [], [])

    def publish(self, df: DataFrame) -> None:
        version = f"v-{uuid.uuid4().hex}"
        df.select(*self._t.schema.fieldNames()).write.mode("errorifexists").parquet(f"{self._t.path}/{version}")
        self._t._record({"all": version}, -1)

    def read(self) -> DataFrame:
        return self._t._rows(self._t._latest()[1].values())
