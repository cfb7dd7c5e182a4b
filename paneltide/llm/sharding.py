"""K-d tree sharding: cut the documents at weighted medians until each shard has its share of bytes.

Every cut is made along the metadata dimension whose values spread widest in
the part being cut.  The weighted median is found on the cluster: sizes are
summed in bins of the cut position, and only the bin that holds the median is
looked at again, more finely.  Rows with equal values are ordered by hashes of
their text, then their id: copies of a text mostly stay together, and a value or
a text that many rows share can be cut as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from paneltide.llm.storage import stored
from paneltide.operators.ranking import with_global_rank
from paneltide.session import shuffle_partitions

#: A cut position has this many bits: the scaled metadata value, then the hash that orders equal values.
VALUE_BITS, HASH_BITS = 30, 30
#: So many of the hash's bits come from the text.
TEXT_BITS = 18
BIN_BITS = 10


def _text_places(rows: DataFrame, column: str) -> DataFrame:
    """Replace a text column by the place of its value among the distinct ones in order; null comes first."""
    places = with_global_rank(rows.select(column).distinct(), [F.col(column).asc_nulls_first()], "place")
    return rows.join(places.withColumnRenamed(column, "value"), F.col(column).eqNullSafe(F.col("value"))).withColumn(
        column, F.col("place").cast("double")).drop("value", "place")


def _small_table(df: DataFrame, names: list[str], rows: list[tuple[int, ...]]) -> DataFrame:
    """A table of whole numbers, one row for each part being cut."""
    values = ", ".join("(" + ", ".join(f"{v}L" for v in row) + ")" for row in rows)
    return df.sparkSession.sql(f"SELECT * FROM VALUES {values} AS t({', '.join(names)})")


def shard_by_kd_tree(
    docs: DataFrame, dimensions: dict[str, Column], target_bytes: int | None = None, shards: int | None = None,
) -> DataFrame:
    """Put every row into a shard of about equal bytes.

    ``docs`` has ``doc_id`` and ``text``; ``dimensions`` are numeric columns
    (null counts as 0) or text columns over it.  Give either the number of ``shards`` or
    ``target_bytes``, from which it follows.  A document's size is its UTF-8
    bytes plus 1, so null and empty texts have size 1.  Of a text dimension, the
    order of its distinct values counts.

    Returns ``doc_id``, ``size``, ``text_crc32`` (of a null text: 0),
    ``shard`` (from 0) and ``slot`` (the row's place in its shard, without
    gaps).  Repeated rows each get a place.  An empty table gives no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    names = [f"dimension_{i}" for i in range(len(dimensions))]
    rows = stored(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            *(c.alias(n) for n, c in zip(names, dimensions.values())),
        ).withColumn("order_hash", F.shiftleft(F.shiftrightunsigned(F.xxhash64("text_crc32", "size"), 64 - TEXT_BITS), HASH_BITS - TEXT_BITS)
                     + F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - HASH_BITS + TEXT_BITS)),
        "shard-rows",
    )
    texts = [n for n in names if isinstance(rows.schema[n].dataType, StringType)]
    for name in texts:
        rows = _text_places(rows, name)
    rows = rows.withColumns({n: F.coalesce(F.nanvl(F.col(n).cast("double"), F.lit(0.0)), F.lit(0.0)) for n in names})
    if texts:
        rows = stored(rows, "shard-rows")
    spans = [F.struct(F.min(n).alias("low"), F.max(n).alias("high")).alias(n) for n in names]
    whole = rows.agg(F.sum("size").alias("size"), *spans).first()
    if shards is None:
        shards = max(1, -(-(whole["size"] or 0) // target_bytes))
    if whole["size"] is None:
        shards = 1
    scale = {n: (whole[n]["high"] - whole[n]["low"] or 1.0) if whole["size"] else 1.0 for n in names}
    parts, level = {0: shards}, rows.withColumn("shard", F.lit(0).cast("long"))  # first shard number of each part: its shards
    while max(parts.values()) > 1:
        level, parts = _cut(level, parts, names, whole, scale)
    return _number(level)


def _cut(rows: DataFrame, parts: dict[int, int], names: list[str], whole, scale: dict[str, float]) -> tuple[DataFrame, dict[int, int]]:
    """Cut every part that holds several shards in two, by bytes in proportion to the shards on each side."""
    open_parts = {p: n for p, n in parts.items() if n > 1}
    spread = rows.groupBy("shard").agg(
        F.sum("size").alias("size"), *(((F.max(n) - F.min(n)) / F.lit(scale[n])).alias(n) for n in names))
    state = []  # part, dimension, first position and bits of the bin that holds the cut, bytes wanted before the cut
    for r in spread.where(F.col("shard").isin(list(open_parts))).collect():  # one row for each part
        n = open_parts[r["shard"]]
        widest = max(range(len(names)), key=lambda i: r[names[i]])
        state.append((r["shard"], widest, 0, VALUE_BITS + HASH_BITS, r["size"] * (n // 2) // n, r["size"]))
    value = F.element_at(F.array(*(
        ((F.col(n) - F.lit(whole[n]["low"])) / F.lit(scale[n]) * (2**VALUE_BITS - 1)).cast("long") for n in names)), F.col("dimension").cast("int") + 1)
    position = F.shiftleft(value, HASH_BITS) + F.col("order_hash")
    columns = ["shard", "dimension", "first", "bits", "wanted"]
    cuts: dict[int, tuple[int, int]] = {}
    while state:
        bins = (
            rows.join(_small_table(rows, columns, [s[:5] for s in state]), "shard")
            .withColumn("offset", position - F.col("first"))
            .withColumn("bin", F.expr(f"shiftright(offset, cast(greatest(bits - {BIN_BITS}, 0) AS int))"))
            .where("offset >= 0 AND bin < shiftleft(1L, cast(least(bits, %d) AS int))" % BIN_BITS)
            .groupBy("shard", "wanted", "bin").agg(F.sum("size").alias("bytes"))
        )
        # A part has at most 2**BIN_BITS bins, and one of them holds the cut.
        upto = F.sum("bytes").over(Window.partitionBy("shard").orderBy("bin"))
        crossing = (
            bins.withColumn("upto", upto).where("upto >= wanted")
            .groupBy("shard").agg(F.min(F.struct("bin", "upto", "bytes")).alias("at")).collect()
        )
        found = {r["shard"]: r["at"] for r in crossing}
        following = []
        for part, dimension, first, bits, wanted, size in state:
            at, step = found[part], max(bits - BIN_BITS, 0)
            start, before = first + (at["bin"] << step), at["upto"] - at["bytes"]
            if step == 0 or at["bytes"] * 100_000 <= size:  # one position, or too few bytes to matter
                nearer_end = at["upto"] - wanted <= wanted - before
                cuts[part] = (dimension, start + (1 << step) if nearer_end else start)
            else:
                following.append((part, dimension, start, step, wanted - before, size))
        state = following
    table = _small_table(rows, ["shard", "dimension", "cut", "step"], [(p, d, c, open_parts[p] // 2) for p, (d, c) in cuts.items()])
    moved = rows.join(table, "shard", "left").withColumn(
        "shard", F.when(position >= F.col("cut"), F.col("shard") + F.col("step")).otherwise(F.col("shard")))
    after = {p: n for p, n in parts.items() if n == 1}
    for p, n in open_parts.items():
        after |= {p: n // 2, p + n // 2: n - n // 2} if p in cuts else {p: 1}
    return moved.select(rows.columns), after


def _number(rows: DataFrame) -> DataFrame:
    """Number each shard's rows from 0, in groups small enough for one task."""
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(shuffle_partitions(rows.sparkSession))))
    sizes = rows.groupBy("shard", "bucket").agg(F.count("*").alias("rows"))
    starts = sizes.select(
        "shard", "bucket", (F.sum("rows").over(Window.partitionBy("shard").orderBy("bucket")) - F.col("rows")).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32"))
    return rows.join(starts, ["shard", "bucket"]).select(
        "doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), (F.col("start") + place - 1).alias("slot"))
