"""Reading and decoding the commerce message feeds.

A feed is a sequence of broker records ``(msg_seq, msg_key, msg_value,
msg_time)`` where ``msg_value`` is the JSON text of one event.  Decoding uses
a declared schema (never inference).  A message is *malformed* when its text
is not one JSON object or when a declared field carries another JSON type
than declared (a number sent as text, for instance).  Malformed messages are
kept, flagged ``parse_ok = false`` with every parsed column null, so that
quarantine and quality reports can count them.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.times import from_epoch_millis
from strata.schemas import FEED_COLUMNS, FEED_FIELDS, RAW_FEED_SCHEMA

_CORRUPT = "_corrupt_record"
_END = "end_of_input"


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """A stored feed (Parquet) from its first message."""
    return spark.read.parquet(path)


def read_feed_stream(spark: SparkSession, path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet feed files as a stream, oldest file first.

    Each new file is one slice of the feed in arrival order.
    """
    reader = spark.readStream.schema(RAW_FEED_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path).withColumn("msg_partition", F.coalesce("msg_partition", F.lit(0)))


def end_of_input(at: datetime) -> str:
    """The text of a message that tells streams that nothing before ``at``
    follows, so that their open windows close.  It counts as no order, click or
    user anywhere."""
    return f'{{"{_END}":{int(at.replace(tzinfo=at.tzinfo or timezone.utc).timestamp() * 1000)}}}'


def ends_input(text: Column) -> Column:
    """Whether a message is one of ``end_of_input``."""
    return F.coalesce(text.startswith(f'{{"{_END}":'), F.lit(False))


def _one_object(text: Column) -> Column:
    # The schema reader stops after the first complete value.  A text with a
    # single "}" at its end cannot hold more; any other is read as the only
    # item of a list, which fails when something follows the object.  Spark works
    # out what several conditions share for every row, also behind "and" and "or",
    # but not inside "when": only that keeps the second parse to the few that need it.
    closing = F.length(text) - F.length(F.replace(text, F.lit("}"), F.lit("")))
    return text.rlike(r"^\s*\{") & text.rlike(r"\}\s*$") & F.when(closing == 1, True).otherwise(F.size(_strict(text)) == 1)


def _strict(text: Column) -> Column:
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<variant>", {"allowSingleQuotes": "false"})


def _wrong_string_type(text: Column, field: str) -> Column:
    # A declared text field whose JSON value is not a string and not null: the
    # schema reader would turn the number or object into text.  The pattern
    # finds the few messages worth a look at the type of the top-level field.
    kind = F.schema_of_variant(F.try_variant_get(F.get(_strict(text), F.lit(0)), f"$.{field}", "variant"))
    return F.when(text.rlike(r'"' + field + r'"\s*:\s*[^"\sn]'), ~F.coalesce(kind, F.lit("VOID")).isin("STRING", "VOID")).otherwise(False)


def decode_feed(raw: DataFrame, feed: str, keep_text: bool = False) -> DataFrame:
    """Decode one feed's raw records into typed columns.

    Output: ``msg_seq, msg_time, parse_ok`` and the feed's typed columns
    (``event_time`` from the epoch-millisecond field ``timestamp``; for
    payments ``timestamp`` when present and not null, else ``eventTime``).
    With ``keep_text`` the raw ``msg_value`` is kept as well, and
    ``msg_partition`` where the feed has it.  A message of ``end_of_input`` gives
    a row with nothing but its ``event_time``.
    """
    fields = FEED_FIELDS[feed]
    schema = T.StructType([T.StructField(n, t, True) for n, t in fields]
                          + [T.StructField(_END, T.LongType(), True),
                             T.StructField(_CORRUPT, T.StringType(), True)])
    text = F.col("msg_value")
    parsed = F.from_json(text, schema, {"mode": "PERMISSIVE", "allowSingleQuotes": "false",
                                        "columnNameOfCorruptRecord": _CORRUPT})
    staged = raw.withColumn("_m", parsed)
    m = F.col("_m")
    checks = [
        m.isNotNull(),
        m[_CORRUPT].isNull(),
        _one_object(text),
    ]
    for name, dtype in fields:
        if isinstance(dtype, T.StringType):
            checks.append(m[name].isNull() | ~_wrong_string_type(text, name))
    ok = reduce(lambda a, b: a & b, checks)
    staged = staged.withColumn("parse_ok", F.coalesce(ok, F.lit(False)))

    def field(name: str) -> Column:
        return F.when(F.col("parse_ok"), m[name])

    out = []
    for name in FEED_COLUMNS[feed]:
        if name == "event_time":
            if feed == "order_paid_log":
                millis = F.coalesce(m["timestamp"], m["eventTime"])
            else:
                millis = m["timestamp"]
            out.append(F.when(F.col("parse_ok"), from_epoch_millis(F.coalesce(m[_END], millis))).alias("event_time"))
        else:
            out.append(field(name).alias(name))
    keep = ["msg_seq", "msg_time", "parse_ok"] + [c for c in ("msg_partition",) if c in raw.columns] \
        + (["msg_value"] if keep_text else [])
    typed = staged.select(*keep, *out)
    # Emit the decoded row through a one-row generator.  Filters on decoded
    # columns then stay above the generator instead of being pushed into the
    # scan with the JSON parse copied into every predicate, so each message is
    # parsed exactly once.
    return typed.select(F.inline(F.array(F.struct(*typed.columns))))


def read_topic_stream(spark: SparkSession, servers: str, topic: str,
                      starting_offsets: str = "earliest") -> DataFrame:
    """Read a broker topic as a raw feed stream: committed records only, from
    the earliest offset, as ``msg_seq`` (offset), ``msg_key``, ``msg_value``
    and ``msg_time``.  Needs the Spark Kafka connector on the classpath.
    Offsets order records within one partition of the topic, which is how
    producers keyed by order or user keep a key's messages in order; a record is
    identified by ``msg_partition`` and offset.
    """
    records = (spark.readStream.format("kafka")
               .option("kafka.bootstrap.servers", servers)
               .option("subscribe", topic)
               .option("startingOffsets", starting_offsets)
               .option("kafka.isolation.level", "read_committed")
               .load())
    return records.select(F.col("offset").alias("msg_seq"),
                          F.col("key").cast("string").alias("msg_key"),
                          F.col("value").cast("string").alias("msg_value"),
                          F.col("timestamp").alias("msg_time"),
                          F.col("partition").alias("msg_partition"))
