"""Best-fit packing of documents into token sequences with a grouping genetic algorithm.

A solution is a set of bins.  Crossover puts whole well-filled bins of one
parent into the other, removes the bins that hold any of their documents a
second time and best-fits the documents this displaces.

The pieces are dealt at random into groups of bounded size, and several
islands evolve solutions for each group on different executors.  Between
epochs the best solution of each island moves on to the next island.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paneltide.llm.storage import spread, stored
from paneltide.llm.tokens import rank_encoding, token_ids
from paneltide.session import shuffle_partitions


def document_pieces(docs: DataFrame, capacity: int = 2048, rank_file: str | None = None, end_id: int = 0) -> DataFrame:
    """Tokenize whole texts, put ``end_id`` after each, and cut only those longer than ``capacity``.

    All pieces of a cut document have ``capacity`` tokens but the first, which
    may have fewer.  Returns ``doc_id``, ``piece``, ``start``, ``length`` and
    ``ids_crc32``.  A null text counts as empty: one piece with the end token.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = rank_encoding(rank_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(token_ids(encoding, text.as_py()), np.uint32(end_id)).astype("<u4")
                bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                rows += [(doc_id, i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"]) if rows else pa.RecordBatch.from_pylist([], pa.schema(
                    [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return spread(texts).mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


class Bins:
    """Bins of one solution: items by bin, and the bins by the room they have left."""

    def __init__(self, sizes: list[int], capacity: int):
        self.sizes, self.capacity = sizes, capacity
        self.items: dict[int, list[int]] = {}
        self.room: dict[int, int] = {}
        self.by_room: list[set[int]] = [set() for _ in range(capacity + 1)]
        self.rooms = 0  # bit r is set if some bin has room r
        self.next = 0

    def add(self, items: list[int]) -> int:
        """Open a bin with these items."""
        at, self.next = self.next, self.next + 1
        self.items[at] = items
        self._place(at, self.capacity - sum(self.sizes[i] for i in items))
        return at

    def _place(self, at: int, room: int) -> None:
        self.room[at] = room
        self.by_room[room].add(at)
        self.rooms |= 1 << room

    def _lift(self, at: int) -> int:
        room = self.room[at]
        self.by_room[room].discard(at)
        if not self.by_room[room]:
            self.rooms &= ~(1 << room)
        return room

    def remove(self, at: int) -> list[int]:
        """Close a bin and return its items."""
        self._lift(at)
        del self.room[at]
        return self.items.pop(at)

    def best_fit(self, items: list[int]) -> None:
        """Put each item into the fullest bin that has room, or open one."""
        for i in items:
            size = self.sizes[i]
            fitting = self.rooms >> size
            if not fitting:
                self.add([i])
                continue
            at = min(self.by_room[size + (fitting & -fitting).bit_length() - 1])
            self.items[at].append(i)
            self._place(at, self._lift(at) - size)

    def fitness(self) -> tuple[int, float]:
        """Fewer bins first, then fuller full ones: room gathered in few bins takes later items."""
        return -len(self.items), sum(r * r for r in self.room.values())


def _child(a: Bins, b: Bins, random: np.random.Generator) -> Bins:
    """Cross two solutions: whole well-filled bins of ``b`` go into ``a``."""
    filled = sorted(b.items, key=lambda at: (b.room[at], at))
    filled = filled[: max(1, len(filled) // 2)]
    chosen = [b.items[filled[i]] for i in random.choice(len(filled), max(1, len(filled) // 4), replace=False)]
    taken = {i for items in chosen for i in items}
    child, displaced = Bins(a.sizes, a.capacity), []
    for items in a.items.values():
        if taken.isdisjoint(items):
            child.add(list(items))
        else:
            displaced += [i for i in items if i not in taken]
    for items in chosen:
        child.add(list(items))
    # The emptiest bins are dealt anew with the displaced items.
    for at in sorted(child.items, key=lambda at: (-child.room[at], at))[: max(1, len(child.items) // 50)]:
        displaced += child.remove(at)
    child.best_fit(sorted(displaced, key=lambda i: (-a.sizes[i], i)))
    return child


def evolve(sizes: list[int], capacity: int, starts: list[list[int]], seed: int, population: int = 4, children: int = 12) -> list[int]:
    """Improve solutions of one island; a solution is the bin number of each item.

    ``starts`` are earlier solutions to begin with.  Stops early at the least
    possible number of bins.
    """
    random = np.random.default_rng(seed)
    least = -(-sum(sizes) // capacity)
    pool = []
    for start in starts:
        groups: dict[int, list[int]] = {}
        for item, at in enumerate(start):
            groups.setdefault(at, []).append(item)
        solution = Bins(sizes, capacity)
        for items in groups.values():
            solution.add(items)
        pool.append(solution)
    while len(pool) < population:
        noise = random.normal(0, 0 if not pool else capacity / 50, len(sizes))
        solution = Bins(sizes, capacity)
        solution.best_fit(np.argsort(-(np.array(sizes) + noise), kind="stable").tolist())
        pool.append(solution)
        if len(solution.items) <= least:
            break
    pool.sort(key=Bins.fitness, reverse=True)
    for _ in range(children):
        if len(pool[0].items) <= least or len(pool) < 2:
            break
        first, second = random.choice(len(pool), 2, replace=False)
        pool.append(_child(pool[min(first, second)], pool[max(first, second)], random))
        pool.sort(key=Bins.fitness, reverse=True)
        pool.pop()
    out = [0] * len(sizes)
    for number, items in enumerate(pool[0].items.values()):
        for i in items:
            out[i] = number
    return out


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, group_pieces: int = 4096, islands: int = 2, epochs: int = 2,
) -> DataFrame:
    """Pack pieces of at most ``capacity`` tokens into as few sequences as the search finds.

    Adds ``sequence_id`` (any number) and ``offset`` (where the piece begins
    in its sequence) to the rows.  Pieces that fill a sequence keep one of
    their own.  Repeated rows are packed as often as they occur.
    """
    rows = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    groups = max(1, -(-rows.where(F.col("length") < capacity).count() // group_pieces))
    full = rows.where(F.col("length") >= capacity)
    # 2 * row is even and 2 * (group, bin) + 1 odd, so the numbers never meet.
    full = full.select(*pieces.columns, (F.col("row") * 2).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    open_rows = rows.where(F.col("length") < capacity).withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))
    # A group holds about group_pieces rows whatever the size of the input.
    lists = stored(open_rows.groupBy("group").agg(F.sort_array(F.collect_list(F.struct("length", "row"))).alias("items")), "packing-groups")
    state = lists.select("group", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"), F.col("items.length").alias("sizes"))
    state = state.withColumn("starts", F.lit(None).cast("array<array<int>>"))
    schema = "group long, island int, sizes array<long>, best array<int>, bins int"

    for epoch in range(epochs):

        def step(batches: Iterator[pa.RecordBatch], epoch: int = epoch) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                best = [
                    evolve(sizes, capacity, starts or [], seed=(group * islands + island) * epochs + epoch)
                    for group, island, sizes, starts in zip(*(c.to_pylist() for c in batch.columns))]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:3], pa.array(best, pa.list_(pa.int32())), pa.array([max(b) + 1 for b in best], pa.int32())],
                    ["group", "island", "sizes", "best", "bins"])

        tasks = min(groups * islands, shuffle_partitions(rows.sparkSession))
        found = stored(
            state.select("group", "island", "sizes", "starts").repartition(tasks, "group", "island").mapInArrow(step, schema), "packing-islands")
        ring = Window.partitionBy("group").orderBy("island")  # a row for each island
        guest = F.coalesce(F.lag("best").over(ring), F.last("best").over(ring.rowsBetween(0, Window.unboundedFollowing)))
        state = found.withColumn("starts", F.array("best", guest))
    best = found.groupBy("group").agg(F.min_by("best", F.struct("bins", "island")).alias("best"))
    item = F.explode(F.arrays_zip(F.col("items.row").alias("row"), F.col("best").alias("bin")))
    placed = lists.join(best, "group").select("group", item.alias("item")).select("group", "item.row", "item.bin")
    inside = Window.partitionBy("group", "bin").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    packed = (
        open_rows.drop("group").join(placed, "row")
        .withColumn("offset", F.coalesce(F.sum("length").over(inside), F.lit(0)))
        .select(*pieces.columns, ((F.col("group") * 2**24 + F.col("bin")) * 2 + 1).alias("sequence_id"), "offset")
    )
    return full.unionByName(packed)


def pack_documents(docs: DataFrame, capacity: int = 2048, rank_file: str | None = None) -> DataFrame:
    """Tokenize, cut and pack every document; see ``document_pieces`` and ``pack_pieces``."""
    return pack_pieces(document_pieces(docs, capacity, rank_file), capacity)
