"""Table sinks: full overwrite, partition overwrite, upsert by key, and
micro-batches written once."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import written_once


def overwrite_external_table(df: DataFrame, name: str, path: str, fmt: str = "orc",
                             compression: str = "snappy") -> None:
    """Drop the catalog table ``name``, then recreate it as an external table
    at ``path`` holding ``df``, in a compressed columnar format."""
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    (df.write.format(fmt).option("compression", compression).option("path", path)
       .mode("overwrite").saveAsTable(name))


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the whole table at ``path``."""
    df.write.format(fmt).mode("overwrite").save(path)


def write_partitions(df: DataFrame, path: str, by: list[str], fmt: str = "parquet") -> None:
    """Replace only the partitions present in ``df`` (dynamic partition
    overwrite); other partitions of the table stay as they are."""
    (df.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*by).save(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def read_stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The columns of ``schema`` of the table at ``path``; no rows when nothing
    was written yet."""
    empty = spark.createDataFrame([], schema)
    return spark.read.schema(empty.schema).parquet(path).select(*empty.columns) if path_exists(spark, path) else empty


def upsert(rows: DataFrame, path: str, keys: list[str], by: str | None = None) -> None:
    """Replace stored rows whose ``keys`` appear in ``rows`` and add the others.

    Only the partitions of column ``by`` that ``rows`` touch (a few days of a
    micro-batch) are read and replaced; without ``by`` it is the whole table.  The
    new content is written to the shared checkpoint folder before it replaces the
    old, so repeating the same upsert leaves the table as it is.  ``rows`` are
    computed once: those of a micro-batch would otherwise go through the stream's
    state again for each use.  Keys compare null-safe.
    """
    rows = written_once(rows)
    stored = read_stored(rows.sparkSession, path, rows.schema)
    if by:
        touched = [r[0] for r in rows.select(by).distinct().collect()]
        stored = stored.where(F.col(by).isin(touched))
    new = rows.select(*[F.col(k).alias(f"_u_{k}") for k in keys])
    same = reduce(lambda a, b: a & b, [stored[k].eqNullSafe(new[f"_u_{k}"]) for k in keys])
    merged = written_once(stored.join(new, same, "left_anti").unionByName(rows))
    writer = merged.write.mode("overwrite")
    if by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(by)
    writer.parquet(path)


def write_batch(rows: DataFrame, path: str, name: str) -> None:
    """Add the rows of one micro-batch to the table at ``path``, as a partition
    ``batch=<name>``.  A batch that is complete there is not written again, so a
    replay changes nothing."""
    folder = f"{path}/batch={name}"
    if not path_exists(rows.sparkSession, f"{folder}/_SUCCESS"):
        rows.write.mode("overwrite").parquet(folder)


def batch_name(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """A name for a micro-batch that no other query uses: the id that the query
    keeps in its checkpoint for life, and the number of the batch."""
    return f"{json.loads(spark.read.text(f'{checkpoint}/metadata').first()[0])['id']}-{batch_id}"


def jdbc_batch_writer(url: str, table: str, properties: dict | None = None,
                      batch_size: int = 1000):
    """A ``foreachBatch`` function appending each micro-batch to a database
    table over JDBC, ``batch_size`` rows per insert round trip.  The driver
    class must be on the classpath and named in ``properties``."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.jdbc(url, table, mode="append", properties=props)

    return write
