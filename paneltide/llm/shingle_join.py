"""N-gram Jaccard join over parity sketches.

The distinct word n-grams of a document are dealt by their hash into blocks,
and the hashes in a block are combined with XOR.  An n-gram that only one of
two documents has changes one block, so the number of blocks that differ is
at most the size of the symmetric difference.  Similar documents therefore
share a block among any ``difference + 1`` of them.  Document sizes are split
in bands that double; a pair is sought in the band of its larger document.

Documents that share a block are candidates.  First each is compared with the
smallest id in the block, which connects large groups of copies with few
comparisons.  Then all candidates that are still in different groups are
compared, if short bit sketches, whose Hamming distance is a lower bound as
well, don't rule them out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from paneltide.llm.components import connected_components
from paneltide.llm.storage import spread, stored
from paneltide.llm.words import mix, shingle_set

#: Words in a bit sketch of 512 bits.
SKETCH_WORDS = 8


class SimilarityBound:
    """What a Jaccard similarity of at least ``percent`` hundredths allows, in whole numbers."""

    def __init__(self, percent: int):
        if not 50 < percent <= 100:
            raise ValueError("the similarity must be over 50 percent")
        self.percent = percent

    def difference(self, a: int, b: int) -> int:
        """The largest symmetric difference of linked sets with ``a`` and ``b`` members."""
        return (100 - self.percent) * (a + b) // (100 + self.percent)

    def largest(self, a: int) -> int:
        """The largest set that can be linked with one of ``a`` members."""
        return 100 * a // self.percent


def _blocks(hashes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The non-empty blocks of sorted ``hashes`` and the XOR of the hashes in each."""
    place = ((hashes >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
    first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    return place[first], np.bitwise_xor.reduceat(hashes, first)


def block_keys(hashes: np.ndarray, bound: SimilarityBound) -> np.ndarray:
    """Keys of which two linked sets have at least one in common; ``hashes`` are sorted and distinct.

    In the band of its own size and in the next, if partners reach it, a set
    gives its first non-empty blocks, one more than can differ.  If it has
    fewer, the hashes are dealt anew and it gives those blocks as well, until
    there are enough.  Of two linked sets, the one that stops first has an
    unchanged block which the other gives too.
    """
    size, keys = len(hashes), []
    if not size:
        return np.empty(0, np.uint64)
    band = size.bit_length()
    for at in (band, band + 1):
        partner = min(bound.largest(size), 2**at - 1)
        if partner < 2 ** (at - 1):
            continue
        wanted = bound.difference(size, partner) + 1
        most = bound.difference(2**at - 1, 2**at - 1)
        count = 1 if most == 0 else most + max(2, most // 8)
        dealt = hashes
        for deal in range(64):
            place, value = _blocks(dealt, count)
            tag = mix(place[:wanted] + np.uint64((at << 40) + (deal << 48)))
            keys.append(mix(value[:wanted] ^ tag))
            if len(place) >= wanted:
                break
            dealt = np.sort(mix(dealt + np.uint64(1)))
    return np.concatenate(keys)


def bit_sketch(hashes: np.ndarray, words: int = SKETCH_WORDS) -> list[int]:
    """64 bits for each of ``words``, a power of 2; each hash flips one bit.

    Two sketches differ in at most as many bits as the sets in members.  XOR
    of a sketch's halves gives the sketch of half the length.
    """
    bits = np.bincount((hashes & np.uint64(64 * words - 1)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64).tolist()


def document_sketches(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """For every document its set size, a hash of the whole set, the bit sketch and the block keys."""
    bound = SimilarityBound(percent)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                sets = [shingle_set(text.as_py(), words) for text in part.column(1)]
                keys = [block_keys(s, bound) for s in sets]
                ends = np.concatenate(([0], np.cumsum([len(k) for k in keys]))).astype(np.int32)
                whole = [int(np.bitwise_xor.reduce(mix(s)).view(np.int64)) if len(s) else 0 for s in sets]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(whole, pa.int64()),
                    pa.array([bit_sketch(s) for s in sets], pa.list_(pa.int64())),
                    pa.array([bit_sketch(s, max(SKETCH_WORDS, 2 ** len(s).bit_length() // 64)) for s in sets], pa.list_(pa.int64())),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys).view(np.int64)))],
                    ["doc_id", "n_shingles", "set_hash", "sketch", "long_sketch", "keys"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return spread(texts).mapInArrow(
        sketch, "doc_id long, n_shingles long, set_hash long, sketch array<long>, long_sketch array<long>, keys array<long>")


def _may_link(percent: int) -> str:
    """Whether the sketches of rows ``a`` and ``b`` allow a link."""
    distance = " + ".join(f"bit_count(a.sketch[{i}] ^ b.sketch[{i}])" for i in range(SKETCH_WORDS))
    return f"{100 + percent} * ({distance}) <= {100 - percent} * (a.n_shingles + b.n_shingles)"


def _near_by_sketch(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` that sketches as long as the documents' sets don't rule out."""
    long = sketches.select("doc_id", "n_shingles", "long_sketch").dropDuplicates(["doc_id"])
    # Linked sets differ in length by a quarter at most, so one sketch may have twice the other's length.
    length = "least(size(a.long_sketch), size(b.long_sketch))"
    half = lambda s: (
        f"IF(size({s}.long_sketch) = {length}, {s}.long_sketch, "
        f"zip_with(slice({s}.long_sketch, 1, {length}), slice({s}.long_sketch, 1 + {length}, {length}), (x, y) -> x ^ y))")
    distance = f"aggregate(zip_with({half('a')}, {half('b')}, (x, y) -> bit_count(x ^ y)), 0, (sum, x) -> sum + x)"
    return (
        pairs.alias("p").join(long.alias("a"), F.expr("p.a = a.doc_id")).join(long.alias("b"), F.expr("p.b = b.doc_id"))
        .where(f"{percent} * greatest(a.n_shingles, b.n_shingles) <= 100 * least(a.n_shingles, b.n_shingles)")
        .where(f"{100 + percent} * {distance} <= {100 - percent} * (a.n_shingles + b.n_shingles)").select("p.a", "p.b")
    )


def _linked(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose exact Jaccard similarity reaches the threshold."""
    pairs = stored(_near_by_sketch(stored(pairs, "block-pairs"), sketches, percent), "candidates")
    # Stored, the ids have a known size: if they are few, Spark sends them to the texts and not the texts to them.
    ids = stored(pairs.select(F.col("a").alias("doc_id")).unionByName(pairs.select(F.col("b").alias("doc_id"))).distinct(), "candidate-ids")
    texts = stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).join(ids, "doc_id"), "candidate-texts")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, first = None, None
        for batch in batches:
            good = []
            for a, text_a, text_b in zip(batch.column(0).to_pylist(), batch.column(2), batch.column(3)):
                if a != last:
                    last, first = a, shingle_set(text_a.as_py(), words)
                second = shingle_set(text_b.as_py(), words)
                common = len(first) + len(second) - len(np.unique(np.concatenate((first, second))))
                good.append(100 * common >= percent * (len(first) + len(second) - common))
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    return (
        pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long")
    )


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by links between similar texts.

    A document's set holds its distinct ``words``-word shingles, A-Z in lower
    case; two documents link when their sets' Jaccard similarity is at least
    ``percent`` hundredths.  Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` reachable by links.  Null and
    empty texts and texts of white space have no shingles and link with
    nothing.  Repeated rows are each returned, with the same component.
    """
    sketches = stored(document_sketches(docs, words, percent), "sketches")
    # Equal sets need no comparison: one document stands for them.
    same = sketches.where("n_shingles > 0").groupBy("n_shingles", "set_hash").agg(F.min("doc_id").alias("class_id"))
    classes = stored(
        sketches.select("doc_id", "n_shingles", "set_hash").join(same, ["n_shingles", "set_hash"]).select("doc_id", "class_id"), "set-classes")
    equal = classes.where("doc_id <> class_id").select(F.col("doc_id").alias("a"), F.col("class_id").alias("b"))

    member = Window.partitionBy("key").orderBy("doc_id")
    shared = stored(
        sketches.select("doc_id", F.explode("keys").alias("key"))
        .select("key", "doc_id", F.first("doc_id").over(member).alias("first"), F.lead("doc_id").over(member).alias("next"))
        .where("doc_id <> first OR next IS NOT NULL").select("key", "doc_id", "first"), "shared-blocks")
    distinct = classes.where("doc_id = class_id").select("doc_id").distinct()
    stars = (
        shared.where("doc_id <> first").select("first", "doc_id").distinct()
        .join(distinct, "doc_id", "left_semi").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    )
    short = stored(sketches.select("doc_id", "n_shingles", "sketch").dropDuplicates(["doc_id"]), "bit-sketches")
    stars = stored(
        stars.alias("p").join(short.alias("a"), F.expr("p.a = a.doc_id")).join(short.alias("b"), F.expr("p.b = b.doc_id"))
        .where(_may_link(percent)).select("p.a", "p.b"), "stars")
    links = stored(_linked(stars, sketches, docs, words, percent).unionByName(equal), "star-links")
    groups = stored(connected_components(links), "star-groups")

    members = (
        shared.join(distinct, "doc_id", "left_semi").join(groups, shared["doc_id"] == groups["id"], "left")
        .select("key", "doc_id", F.coalesce("component_id", "doc_id").alias("group"))
    )
    mixed = members.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high").select("key")
    open_members = stored(
        members.join(mixed, "key").join(short, "doc_id"), "open-blocks")
    a, b = open_members.alias("a"), open_members.alias("b")
    rest = a.join(b, F.expr("a.key = b.key AND a.doc_id < b.doc_id AND a.group <> b.group AND " + _may_link(percent))).select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct()
    rest = rest.join(stars, ["a", "b"], "left_anti")
    found = connected_components(links.unionByName(_linked(rest, sketches, docs, words, percent)))
    return sketches.select("doc_id", "n_shingles").join(found, sketches["doc_id"] == found["id"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of similar ones, that with the smallest ``doc_id``, with all its columns.

    Where ids repeat or are null, rows are told apart by numbers of their own,
    so exactly one row of a group stays.  Texts without words are in no group.
    """
    ids = docs.agg(F.count("*").alias("rows"), F.count_distinct("doc_id").alias("ids")).first()
    if ids["rows"] == ids["ids"]:
        gone = stored(similar_documents(docs, words, percent).where("doc_id <> component_id").select("doc_id").distinct(), "copies")
        return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
    fields = [f"c{i}" for i in range(len(docs.columns))]  # no column can clash with the row's number
    rows = stored(docs.toDF(*fields).withColumn("row", F.monotonically_increasing_id()), "numbered-rows")
    numbered = rows.select(F.col("row").alias("doc_id"), F.col(fields[docs.columns.index("text")]).alias("text"))
    groups = similar_documents(numbered, words, percent).select(F.col("doc_id").alias("row"), F.col("component_id").alias("group"))
    placed = rows.select("row", F.col(fields[docs.columns.index("doc_id")]).alias("id")).join(groups, "row")
    first = F.min(F.struct(F.col("id").isNull(), "id", "row"))
    kept = stored(placed.groupBy("group").agg(first.alias("first")).select("first.row"), "kept-rows")
    return rows.join(kept, "row", "left_semi").select(fields).toDF(*docs.columns)
