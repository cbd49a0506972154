"""The raw log as JSON text messages.

A message is the text of a JSON object with the envelope's fields; its place
in the log (``log_offset``) and any other columns stand beside the text in
``value``, as message brokers deliver them. Both functions also work on
streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from aerogauge import schemas

MESSAGE_FIELDS = ("schema_version", "source", "ingested_at", "event_time", "raw")
_BROKEN = "_broken"


def encode_messages(envelopes: DataFrame) -> DataFrame:
    """Envelopes as JSON text in ``value``; nulls are written as null."""
    others = [c for c in envelopes.columns if c not in MESSAGE_FIELDS]
    return envelopes.select(*others, F.to_json(F.struct(*MESSAGE_FIELDS), {"ignoreNullFields": "false"}).alias("value"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """The envelope fields of each message, and ``bad_text``.

    A text that is no JSON object, or has a field of the wrong kind, never
    stops the job: its fields are null and ``bad_text`` holds it unchanged.
    Validation then refuses it as undecodable. A null text gives nulls only.
    """
    fields = [schemas.ENVELOPE[name] for name in MESSAGE_FIELDS]
    expected = StructType([*fields, StructField(_BROKEN, StringType())])
    parsed = F.from_json("value", expected, {"columnNameOfCorruptRecord": _BROKEN})
    good = F.col("_m")[_BROKEN].isNull() & F.col("value").rlike(r"^\s*\{")
    others = [c for c in messages.columns if c != "value"]
    return messages.withColumn("_m", parsed).withColumn("_good", good).select(
        *others,
        *[F.when(F.col("_good"), F.col("_m")[name]).alias(name) for name in MESSAGE_FIELDS],
        F.when(~F.col("_good"), F.col("value")).alias("bad_text"),
    )
