"""Near-duplicate vectors by Euclidean hashing.

Random projections of the normalised vectors are shifted, divided by a width
and rounded down; ``projections`` of them make a bucket, in each of ``tables``
tables.  Vectors in the same bucket are compared by their exact cosine.

A pair may meet in several tables; it counts in the first.  Large buckets are
split into chunks, and each pair of chunks is compared on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paneltide.llm.components import connected_components
from paneltide.llm.storage import spread, stored
from paneltide.llm.words import mix


class EuclideanHash:
    """Bucket numbers of vectors; near vectors often share one.

    With width 2 and 12 projections, unit vectors with cosine 0.95 share a
    bucket of one table with probability 0.2, and one of 40 with 0.9998.
    """

    def __init__(self, size: int, tables: int = 40, projections: int = 12, width: float = 2.0, seed: int = 42):
        random = np.random.default_rng(seed)
        # Whole numbers make the sums exact, so a vector has the same buckets in every task.
        self.directions = np.rint(random.normal(size=(size, tables * projections)) * 2**12)
        self.shifts = np.rint(random.uniform(0, width, tables * projections) * 2**32)
        self.width, self.tables, self.projections = width * 2**32, tables, projections

    def buckets(self, units: np.ndarray) -> np.ndarray:
        """A 32-bit bucket number for each vector and table."""
        cells = np.floor((np.rint(units * 2**20) @ self.directions + self.shifts) / self.width).astype(np.int64)
        out = np.zeros((len(units), self.tables), np.uint64)
        for cell in np.moveaxis(cells.reshape(len(units), self.tables, self.projections), 2, 0):
            out = mix(out + cell.view(np.uint64))
        return (out >> np.uint64(33)).astype(np.int32)


NOTHING = (np.empty(0, np.int64),) * 3


def _groups(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    edges = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
    return zip(edges[:-1].tolist(), edges[1:].tolist())


def _compare(ids: np.ndarray, side: np.ndarray, units: np.ndarray, buckets: np.ndarray, table: int, threshold: float):
    """Links within a bucket, or between its two chunks: new links of each vector, and the smallest id it connects to."""
    near = units @ units.T >= threshold
    near.flat[:: len(near) + 1] = False
    if not near.any():
        return NOTHING
    rows = np.flatnonzero(near.any(axis=1))
    near = near[np.ix_(rows, rows)]
    if side[0] != side[-1]:  # two chunks; links inside each are found in cells of their own
        near &= side[rows][:, None] != side[rows][None, :]
    new = near.copy()
    for earlier in range(table):
        new &= buckets[rows, earlier][:, None] != buckets[rows, earlier][None, :]
    low = ids[rows].copy()
    while len(rows):
        reach = np.minimum(low, np.where(near, low[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (reach == low).all():
            break
        low = reach
    return ids[rows], new.sum(axis=1), low


def near_vectors(vectors: DataFrame, threshold: float = 0.95, tables: int = 40, chunk_rows: int = 1024) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold``.

    ``vectors`` has ``vec_id`` and ``embedding``, arrays of one length.
    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest ``vec_id`` reachable by links) and ``kept``
    (whether it is this one).  Vectors that are null, zero, of another length
    than most or hold a null or non-finite number link with nothing.
    Repeated rows count as one vector.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    rows = stored(rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "vectors")
    sizes = rows.where("size(embedding) > 0").groupBy(F.size("embedding").alias("size")).count()
    common = sizes.orderBy(F.desc("count"), "size").first()
    size = common["size"] if common else 1
    usable = rows.where(
        (F.size("embedding") == size) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0))
    hashing = EuclideanHash(size, tables)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 2000):
                part = batch.slice(start, 2000)
                values = np.array(part.column(1).flatten()).reshape(-1, size)
                values = values / np.abs(values).max(axis=1, keepdims=True)  # squares of very large or small numbers stay finite
                units = values / np.linalg.norm(values, axis=1, keepdims=True)
                found = hashing.buckets(units)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([u.tobytes() for u in units], pa.binary()), pa.array(found.tolist(), pa.list_(pa.int32()))],
                    ["vec_id", "unit", "buckets"])

    keyed = stored(spread(usable).mapInArrow(hashed, "vec_id long, unit binary, buckets array<int>"), "hashed-vectors")
    places = keyed.select("vec_id", F.posexplode("buckets").alias("table", "bucket"))
    shared = places.groupBy("table", "bucket").count().where("count > 1").withColumn("chunks", F.ceil(F.col("count") / chunk_rows).cast("int")).drop("count")
    # Each vector goes to every pair of chunks that has its own chunk.
    own = F.pmod(F.xxhash64("vec_id"), F.col("chunks")).cast("int")
    cells = (
        places.join(shared, ["table", "bucket"]).withColumn("side", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .select("vec_id", "table", "side", F.xxhash64("table", "bucket", F.least("side", "other"), F.greatest("side", "other")).alias("cell"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            whole = pa.Table.from_batches(parts).combine_chunks()
            cell, table, side, ids = (whole.column(c).to_numpy() for c in ("cell", "table", "side", "vec_id"))
            units = np.frombuffer(b"".join(whole.column("unit").to_pylist()), np.float64).reshape(-1, size)
            buckets = np.array(whole.column("buckets").combine_chunks().flatten()).reshape(-1, tables)
            found = [_compare(ids[a:b], side[a:b], units[a:b], buckets[a:b], int(table[a]), threshold) for a, b in _groups(cell) if b - a > 1]
            out = [np.concatenate([f[i] for f in found]) if found else np.empty(0, np.int64) for i in range(3)]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out], ["vec_id", "links", "low"])

        held: list[pa.RecordBatch] = []
        for batch in batches:  # sorted by cell; the last one may go on in the next batch
            cell = batch.column("cell").to_numpy()
            if not len(cell):
                continue
            if held and held[-1].column("cell")[-1].as_py() != cell[0]:
                yield packed(held)
                held = []
            last = int(np.flatnonzero(cell != cell[-1])[-1]) + 1 if cell[0] != cell[-1] else 0
            if last:
                yield packed([*held, batch.slice(0, last)])
                held = []
            held.append(batch.slice(last))
        if held:
            yield packed(held)

    found = stored(
        cells.join(keyed, "vec_id").select("cell", "table", "side", "vec_id", "unit", "buckets")
        .repartition("cell").sortWithinPartitions("cell", "side", "vec_id")
        .mapInArrow(compare, "vec_id long, links long, low long"), "vector-links")
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("low").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    component = F.coalesce("component_id", "vec_id")
    return (
        rows.select("vec_id").join(links, "vec_id", "left").join(groups, F.col("vec_id") == F.col("id"), "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
    )
