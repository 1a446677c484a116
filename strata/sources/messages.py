"""Serialising report rows as JSON broker messages, and writing them out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def _json_field(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        # Times travel as epoch milliseconds.
        return F.unix_millis(F.col(name)).alias(name)
    return F.col(name)


def to_messages(df: DataFrame, key: Column | None = None,
                carry: list[str] | None = None) -> DataFrame:
    """One message per row: ``msg_key`` (text, or null) and ``msg_value``, a
    JSON object holding every column under its own name, nulls written as JSON
    null.  ``carry`` columns are returned alongside to identify the row."""
    value = F.to_json(F.struct(*[_json_field(df, c) for c in df.columns]), _JSON_OPTIONS)
    msg_key = (key.cast("string") if key is not None else F.lit(None).cast("string"))
    return df.select(*(carry or []), msg_key.alias("msg_key"), value.alias("msg_value"))


def write_messages(messages: DataFrame, path: str, mode: str = "append") -> None:
    """Write messages to a folder as JSON lines (``msg_key``, ``msg_value``).

    A deployment with a broker writes the same two columns with
    ``format("kafka")`` and a ``topic`` option; both are at-least-once.
    """
    messages.select("msg_key", "msg_value").write.mode(mode).json(path)


def write_topic(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish messages to a broker topic (at least once).  Needs the Spark
    Kafka connector on the classpath."""
    (messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())
