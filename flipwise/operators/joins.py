"""Join helpers that only broadcast a side whose size has been checked."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups learned from data (one row per neighbourhood, street, fold...) are
# broadcast when they have at most this many rows; larger ones fall back to a
# shuffle join, where adaptive execution still handles skewed keys.
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def broadcast_checked(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                      *, persist: bool = True) -> DataFrame:
    """Return ``df`` with a broadcast hint if it has at most ``max_rows`` rows.

    The row count is measured, not estimated.  ``persist`` keeps a computed
    lookup in memory so that counting it does not make the join recompute it;
    plain file scans pass ``persist=False`` (their count is read from metadata).
    """
    if persist:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = df.count()
    if n <= max_rows:
        return F.broadcast(df)
    return df


def hot_keys(big: DataFrame, keys: list[str], fraction: float = 0.01, min_share: float = 0.01,
             seed: int = 17) -> DataFrame:
    """Keys holding at least ``min_share`` of a sample of ``big``.

    At most ``1 / min_share`` keys can qualify, so the result is small by
    construction.  The sample only detects keys; no row is dropped from the join.
    """
    sample = big.select(*keys).sample(fraction=fraction, seed=seed).where(
        _all_not_null(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    total = sample.agg(F.sum("_n")).scalar()
    return sample.where(F.col("_n") >= total * F.lit(min_share)).select(*keys)


def _all_not_null(keys):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def skew_aware_join(big: DataFrame, small: DataFrame, keys: list[str], how: str = "inner",
                    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS, salts: int | None = None,
                    sample_fraction: float = 0.01, min_share: float = 0.01,
                    spread_by: list[str] | None = None) -> DataFrame:
    """Join ``big`` to ``small`` on ``keys`` without letting one key flood a task.

    * ``small`` at most ``max_broadcast_rows`` rows (counted): broadcast it, so
      ``big`` is not shuffled at all.
    * Otherwise: keys that hold a large share of ``big`` (found on a sample)
      have their ``big`` rows spread over ``salts`` buckets by a hash of the
      ``spread_by`` columns (default: every column; pass the columns the
      caller keeps so the scan stays pruned), and their ``small`` rows copied
      into every bucket; all other keys use bucket 0.  Each ``big`` row still meets every matching ``small``
      row exactly once, so inner, left, semi and anti joins keep their meaning.
    """
    spark = big.sparkSession
    n_small = small.count()
    if n_small <= max_broadcast_rows:
        return big.join(F.broadcast(small), keys, how)
    salts = salts or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    hot = F.broadcast(hot_keys(big, keys, sample_fraction, min_share).withColumn("_hot", F.lit(True)))
    big_salted = big.join(hot, keys, "left").withColumn(
        "_salt", F.when(F.col("_hot"), F.pmod(F.xxhash64(*(spread_by or big.columns)), F.lit(salts)))
        .otherwise(F.lit(0)).cast("int")).drop("_hot")
    buckets = F.array(*[F.lit(i) for i in range(salts)])
    small_salted = small.join(hot, keys, "left").withColumn(
        "_salt", F.explode(F.when(F.col("_hot"), buckets).otherwise(F.array(F.lit(0))))).drop("_hot")
    return big_salted.join(small_salted, [*keys, "_salt"], how).drop("_salt")
