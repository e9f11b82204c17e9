"""A stored table that batches of rows are merged into, bucket by bucket.

Rows lie in buckets of their key's hash. A batch reads and rewrites only the buckets
that it has keys in, into a folder of its own, and then notes where every bucket's
present rows are. So readers always find a complete table, and a batch that is merged
again after a failure replaces what it wrote before. Rows of older states stay on disk;
remove them when no reader needs them any more.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET = "key_bucket"


class KeyedTable:
    """The table at ``path``. ``buckets`` is fixed once it has rows: more of them make small batches cheaper."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str, buckets: int = 64):
        self.spark, self.path, self.schema, self.key, self.buckets = spark, path.rstrip("/"), schema, key, buckets

    @property
    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def batches(self) -> list[int]:
        """Numbers of the batches merged so far."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/states")
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return []
        found = [s.getPath() for s in files.listStatus(folder)]
        return sorted(int(p.getName()) for p in found if files.exists(p.suffix("/_SUCCESS")))

    def places(self, before: int | None = None) -> dict[int, int]:
        """The batch that holds each bucket's rows, now or before a batch."""
        merged = [n for n in self.batches() if before is None or n < before]
        if not merged:
            return {}
        return {r.bucket: r.batch for r in self.spark.read.parquet(f"{self.path}/states/{merged[-1]}").collect()}

    def rows_at(self, places: dict[int, int]) -> DataFrame:
        paths = [f"{self.path}/rows/{batch}/{BUCKET}={bucket}" for bucket, batch in places.items()]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        """The whole table as of the last merged batch."""
        return self.rows_at(self.places())

    def merge(self, rows: DataFrame, resolve: Callable[[DataFrame], DataFrame], batch: int | None = None) -> None:
        """Merge ``rows`` as batch number ``batch``, or as the next one.

        ``resolve`` gets the stored and the new rows of the buckets concerned and returns those
        that stay. It must keep at least one row of every key.
        """
        if batch is None:
            batch = max(self.batches(), default=-1) + 1
        places = self.places(before=batch)
        touched = [r[0] for r in rows.select(self.bucket).distinct().collect()]  # at most all buckets
        if touched:
            stored = self.rows_at({b: places[b] for b in touched if b in places})
            kept = resolve(stored.unionByName(rows.select(*self.schema.names))).withColumn(BUCKET, self.bucket)
            kept.hint("rebalance", BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(f"{self.path}/rows/{batch}")
            places |= dict.fromkeys(touched, batch)
        state = self.spark.createDataFrame(list(places.items()), "bucket int, batch long")
        state.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/states/{batch}")
