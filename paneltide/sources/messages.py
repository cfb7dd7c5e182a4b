"""JSON messages on a topic: encoding, decoding and quarantine.

A message is a keyless record whose ``value`` is the UTF-8 text of one JSON
object holding one panel row.  The live transport is Kafka (through Spark's
Kafka connector); where no broker is configured, a folder of Parquet files
with the same record columns stands in for the topic, for both batch and
streaming reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from paneltide.session import spread
from paneltide.spec import DEFAULT_TOPIC, MEASURES, PANEL_COLUMNS

# The fixed seven-field schema a message is parsed against.
PANEL_SCHEMA = StructType(
    [
        StructField("country", StringType()),
        StructField("year", IntegerType()),
        StructField("iso_code", StringType()),
        StructField("population", DoubleType()),
        StructField("gdp", DoubleType()),
        StructField("co2", DoubleType()),
        StructField("co2_per_capita", DoubleType()),
    ]
)

# The record columns a topic source gives, as Spark's Kafka source names them.
RECORD_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# In brackets, a value is complete and alone exactly if it gives an array of one object.
_SHAPE_SCHEMA = "array<struct<country: variant>>"


def value_text(value: str = "value") -> Column:
    """The message value as UTF-8 text; invalid bytes become U+FFFD."""
    return F.make_valid_utf8(F.col(value).cast("string"))


def _finite(c: Column) -> Column:
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def classify_records(records: DataFrame) -> DataFrame:
    """Parse every record once and add ``_reason``: NULL for a usable record, else why it is dropped.

    Reasons, first match wins: ``empty`` (NULL, no bytes or only white space),
    ``not_object`` (not one complete JSON object), ``no_country`` (country
    absent, null or not a string) and ``bad_year`` (year absent, null, not an
    integer or outside int range).  The parse is Spark's ``from_json`` with
    partial results, so a bad field only nulls that field; the bare token
    NaN is accepted.  Text, parse and classification are separate
    projections, so each record's text is decoded once; one parse reads the
    fields, another the record's shape and the country's type.
    """
    text = spread(records).withColumn("_text", value_text())
    parsed = text.withColumns(
        {
            "_row": F.from_json(F.col("_text"), PANEL_SCHEMA),
            "_shape": F.from_json(F.concat(F.lit("["), F.col("_text"), F.lit("]")), _SHAPE_SCHEMA),
        }
    )
    t = F.col("_text")
    country_type = F.schema_of_variant(F.get(F.col("_shape"), F.lit(0))["country"])
    reason = (
        F.when(F.col("value").isNull() | t.rlike(r"^\s*$"), F.lit("empty"))
        .when(
            F.col("_shape").isNull() | (F.size("_shape") != 1) | F.get("_shape", F.lit(0)).isNull() | ~t.rlike(r"^\s*\{"),
            F.lit("not_object"),
        )
        .when(F.col("_row.country").isNull() | ~country_type.eqNullSafe("STRING"), F.lit("no_country"))
        .when(F.col("_row.year").isNull(), F.lit("bad_year"))
    )
    return parsed.withColumn("_reason", reason)


def _panel_fields() -> list[Column]:
    return [
        F.col("_row.country").alias("country"),
        F.col("_row.year").alias("year"),
        F.col("_row.iso_code").alias("iso_code"),
        *[_finite(F.col(f"_row.{m}")).alias(m) for m in MEASURES],
    ]


def _emit(when: Column, fields: list[Column]) -> Column:
    """Zero or one output row per input row, as a generator.

    A generator is not a filter, so the optimizer cannot push the
    classification below the repartition that spreads the parsing.
    """
    return F.inline(F.filter(F.array(F.struct(*fields)), lambda _: when))


def kept_rows(classified: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Typed panel rows of the usable records of a ``classify_records`` result."""
    return classified.select(_emit(F.col("_reason").isNull(), [F.col(k).alias(k) for k in keep] + _panel_fields()))


def dropped_rows(classified: DataFrame) -> DataFrame:
    """The dropped records of a ``classify_records`` result, with reason and text."""
    return classified.select(
        _emit(
            F.col("_reason").isNotNull(),
            [F.col("partition"), F.col("offset"), F.col("timestamp"),
             F.col("_reason").alias("reason"), F.col("_text").alias("value_text")],
        )
    )


def decode_messages(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Typed panel rows from topic records, one per usable record.

    Measures that are null, absent, NaN, the string "NaN" or any other
    non-number become NULL.  A bare NaN code is kept as the five characters
    ``"NaN"`` (quotes included), which the cleaning rules then reject.
    """
    return kept_rows(classify_records(records), keep)


def quarantine_records(records: DataFrame) -> DataFrame:
    """The records the decoder drops, with the reason and the value as text."""
    return dropped_rows(classify_records(records))


def json_encode(df: DataFrame, columns: tuple[str, ...] = PANEL_COLUMNS) -> DataFrame:
    """One keyless message per row: ``value`` holds every column as one JSON object.

    Missing values are written as ``null`` (NaN is turned into NULL first), so
    every key is present and the text is standard JSON.
    """
    fields = []
    for name in columns:
        c = F.col(name)
        if isinstance(df.schema[name].dataType, DoubleType):
            c = F.when(~F.isnan(c), c)
        fields.append(c.alias(name))
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return df.select(F.lit(None).cast("binary").alias("key"), F.encode(value, "UTF-8").alias("value"))


def topic_publish(
    messages: DataFrame,
    topic: str = DEFAULT_TOPIC,
    servers: str | None = None,
    folder: str | None = None,
) -> None:
    """Publish each message once to ``topic``: to Kafka when ``servers`` is given, else to a folder.

    The folder transport appends Parquet files holding ``key``, ``value`` and
    ``topic`` under ``folder/topic=<topic>``, which ``topic_scan`` reads back.
    """
    if servers:
        (
            messages.select("key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .save()
        )
        return
    if not folder:
        raise ValueError("give Kafka servers or a folder for the topic")
    messages.select("key", "value").write.mode("append").parquet(f"{folder.rstrip('/')}/topic={topic}")


def topic_scan(
    spark: SparkSession,
    topic: str = DEFAULT_TOPIC,
    servers: str | None = None,
    folder: str | None = None,
    starting_offsets: str = "earliest",
    stream: bool = True,
    max_files_per_trigger: int | None = None,
    min_partitions: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to a topic from the earliest offset, as a stream (default) or a batch.

    With ``servers`` this is Spark's Kafka source.  Otherwise ``folder`` holds
    Parquet files of records with the Kafka source columns; it may be a path
    pattern.  A file source keeps its
    progress in the stream's checkpoint, so a restart resumes without repeats.
    ``min_partitions`` asks the Kafka source to split topic partitions so
    that parsing runs on at least that many tasks; ``max_offsets_per_trigger``
    bounds the records of one micro-batch, so a stream that starts on a long
    backlog works it off in steps.  Each step is clustered on its own.
    """
    if servers:
        reader = spark.readStream if stream else spark.read
        reader = (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
        )
        if min_partitions:
            reader = reader.option("minPartitions", min_partitions)
        if max_offsets_per_trigger and stream:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return reader.load()
    if not folder:
        raise ValueError("give Kafka servers or a folder holding the topic's records")
    if stream:
        reader = spark.readStream.schema(RECORD_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = spark.read
    return reader.parquet(folder)
