"""A prefix trie of conversations: which openings they share, and what caching these would save.

Turns become digests before anything is shuffled, and equal conversations one
weighted sequence.  Tasks insert sorted sequences in batches into a z-fast trie.
It keeps only nodes where sequences part or end, in a table keyed by the digest
of each node's handle: the prefix whose length, of all lengths on the edge to the
node, is divisible by the highest power of two.  A binary search over such lengths
finds where a new sequence leaves the trie, with a number of look-ups that grows
with the logarithm of its length.  Then the edges are expanded into a row for
every prefix, and Spark merges the tries of all batches by prefix.

Sequences are ranked in the order of their digests, so those below a node have
consecutive ranks, and sums over its subtree are differences of running totals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paneltide.llm.storage import stored
from paneltide.operators.ranking import with_global_rank
from paneltide.session import shuffle_partitions

#: Turns that a task inserts before it hands on its trie and begins another.
BATCH_TURNS = 500_000


def two_fattest(low: int, high: int) -> int:
    """The number above ``low``, up to ``high``, that the highest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Node:
    """An edge and the node at its end: ``path`` has the prefix digests of the depths ``top + 1`` to ``depth``."""

    __slots__ = ("parent", "top", "path", "sizes", "count", "conv_id", "first", "last", "ends")

    def __init__(self, parent: Node | None, top: int, path: list[bytes], sizes: list[int]):
        self.parent, self.top, self.path, self.sizes = parent, top, path, sizes
        self.count, self.conv_id, self.first, self.last, self.ends = 0, None, None, None, None

    @property
    def depth(self) -> int:
        return self.top + len(self.path)

    def handle(self) -> bytes:
        return self.path[two_fattest(self.top, self.depth) - self.top - 1]

    def add(self, count: int, conv_id: int, first: int, last: int) -> None:
        """Count conversations that begin with this node's prefix."""
        if self.count:
            conv_id, first, last = min(conv_id, self.conv_id), min(first, self.first), max(last, self.last)
        self.count, self.conv_id, self.first, self.last = self.count + count, conv_id, first, last


class ZFastTrie:
    """Sequences by their prefix digests; ``handles`` and ``edges`` find nodes by the digest of their handle and of their edge's first prefix."""

    def __init__(self):
        self.root = Node(None, 0, [], [])
        self.handles: dict[bytes, Node] = {}
        self.edges: dict[bytes, Node] = {}

    def last_node(self, prefixes: list[bytes]) -> Node:
        """The deepest node whose whole prefix the sequence has; ``prefixes[d - 1]`` is its prefix of depth d."""
        node, low, high = self.root, 0, len(prefixes)
        while low < high:
            middle = two_fattest(low, high)
            found = self.handles.get(prefixes[middle - 1])
            if found is None:
                high = middle - 1
            elif found.depth <= len(prefixes) and prefixes[found.depth - 1] == found.path[-1]:
                node, low = found, found.depth
            else:  # the sequence leaves the trie on the edge to this node
                return found.parent
        return node

    def split(self, node: Node, length: int) -> Node:
        """Cut the edge to ``node`` after ``length`` turns and return the new node there."""
        upper = Node(node.parent, node.top, node.path[:length], node.sizes[:length])
        del self.handles[node.handle()]
        node.parent, node.top, node.path, node.sizes = upper, node.top + length, node.path[length:], node.sizes[length:]
        for part in (upper, node):
            self.handles[part.handle()] = self.edges[part.path[0]] = part
        return upper

    def insert(self, prefixes: list[bytes], sizes: list[int]) -> Node:
        """The node at which the sequence ends, made if it is new."""
        node = self.last_node(prefixes)
        if node.depth == len(prefixes):
            return node
        edge = self.edges.get(prefixes[node.depth])
        if edge is not None:
            low, high = 1, min(len(edge.path), len(prefixes) - node.depth)
            while low < high:  # equal prefixes come first
                middle = (low + high + 1) // 2
                low, high = (middle, high) if edge.path[middle - 1] == prefixes[node.depth + middle - 1] else (low, middle - 1)
            node = self.split(edge, low)
            if node.depth == len(prefixes):
                return node
        leaf = Node(node, node.depth, prefixes[node.depth :], sizes[node.depth :])
        self.handles[leaf.handle()] = self.edges[leaf.path[0]] = leaf
        return leaf

    def expand(self) -> Iterator[tuple]:
        """A row for every prefix: its digest, its parent's, depth, last size, count, smallest id, first and last rank, what ends there."""
        for node in sorted(self.handles.values(), key=lambda n: n.depth, reverse=True):
            node.parent.add(node.count, node.conv_id, node.first, node.last)
            before = node.parent.path[-1] if node.parent.path else b""
            for i, (prefix, size) in enumerate(zip(node.path, node.sizes), 1):
                yield (prefix, before, node.top + i, size, node.count, node.conv_id, node.first, node.last,
                       node.ends if i == len(node.path) else None)
                before = prefix
        root = self.root
        yield b"", None, 0, 0, root.count, root.conv_id, root.first, root.last, root.ends


NODES = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("size", pa.int64()), ("n_convs", pa.int64()),
                   ("conv_id", pa.int64()), ("first", pa.int64()), ("last", pa.int64()), ("ends", pa.binary())])


def _batch_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Insert sequences (rank, conv_id, copies, sequence, digests, sizes) and return the expanded nodes."""

    def rows(trie: ZFastTrie) -> Iterator[pa.RecordBatch]:
        waiting = []
        for row in trie.expand():
            waiting.append(row)
            if len(waiting) == 20_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), NODES)], schema=NODES)
                waiting = []
        if waiting:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), NODES)], schema=NODES)

    trie, turns = ZFastTrie(), 0
    for batch in batches:
        for rank, conv_id, copies, sequence, digests, sizes in zip(*(c.to_pylist() if i < 4 else c for i, c in enumerate(batch.columns))):
            prefixes, prefix = [], b""
            for digest in digests.as_py():
                prefix = hashlib.md5(prefix + digest).digest()
                prefixes.append(prefix)
            end = trie.insert(prefixes, sizes.as_py())
            end.add(copies, conv_id, rank, rank)
            end.ends = sequence
            turns += len(prefixes) + 1
            if turns >= BATCH_TURNS:
                yield from rows(trie)
                trie, turns = ZFastTrie(), 0
    if turns:
        yield from rows(trie)


def turn_sequences(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Each conversation's turns in order, as digests and sizes in code points; ``sequence`` is a digest of all."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", digest.alias("digest"), F.char_length(text).cast("long").alias("size")).alias("turn"))
    if ids is not None:
        rows = rows.unionByName(ids.select(F.col("conv_id").cast("long").alias("conv_id")).distinct().withColumn("turn", F.lit(None).cast(rows.schema["turn"].dataType)))
    listed = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    digests = F.col("turns.digest")
    joined = F.array_join(F.transform(digests, F.hex), "")
    return listed.select("conv_id", F.unhex(F.md5(joined.cast("binary"))).alias("sequence"), digests.alias("digests"), F.col("turns.size").alias("sizes"))


def _running_totals(ranks: DataFrame, count: int) -> DataFrame:
    """Sums of ``saved`` and ``leaf`` over all ranks up to each one, with one window per block of ranks."""
    spark = ranks.sparkSession
    size = -(-count // shuffle_partitions(spark)) or 1
    blocks = ranks.withColumn("block", F.expr(f"rank div {size}"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # one row per shuffle partition
    sums = blocks.groupBy("block").agg(F.sum("saved").alias("s"), F.sum("leaf").alias("l")).select(
        "block", F.coalesce(F.sum("s").over(before), F.lit(0)).alias("s"), F.coalesce(F.sum("l").over(before), F.lit(0)).alias("l"))
    within = Window.partitionBy("block").orderBy("rank")
    return blocks.join(F.broadcast(sums), "block").select(
        "rank", "saved", "leaf", (F.col("s") + F.sum("saved").over(within)).alias("saved_to"), (F.col("l") + F.sum("leaf").over(within)).alias("leaves_to"))


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations, and which of them end at which node.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are
    ordered by ``turn``, null first, repeated numbers by a digest of the turn;
    a null role or text counts as empty, and rows without ``conv_id`` are left
    out.  ``ids`` may list conversations that have no turns; they are members
    of the root alone.  Other columns are not read.

    The first table has a row per distinct opening: ``node`` (its digest),
    ``conv_id`` (the smallest that begins so), ``depth`` in turns,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless
    nodes from here on), ``saved_tokens`` (code points that a cache of all
    openings from here on saves) and ``ends``, which is null where no
    conversation ends.  The second has ``ends`` and ``conv_id``.  Without
    conversations both are empty.
    """
    listed = stored(turn_sequences(turns, ids), "turn-sequences")
    distinct = listed.groupBy("sequence", "digests", "sizes").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    ranked = with_global_rank(distinct, ["digests"], "rank")
    parts = ranked.select("rank", "conv_id", "copies", "sequence", "digests", "sizes").mapInArrow(
        _batch_tries, "node binary, parent binary, depth long, size long, n_convs long, conv_id long, first long, last long, ends binary")
    nodes = stored(parts.groupBy("node", "parent", "depth", "size").agg(
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.min("first").alias("first"),
        F.max("last").alias("last"), F.max("ends").alias("ends")).withColumn("saved", F.expr("(n_convs - 1) * size")), "trie-nodes")
    count = nodes.agg(F.max("last")).first()[0]
    # A sequence owns the nodes in which it comes first: a stretch of its path down to its end.
    totals = stored(_running_totals(
        nodes.groupBy(F.col("first").alias("rank")).agg(F.sum("saved").alias("saved"), (F.min("last") == F.min("first")).cast("long").alias("leaf")),
        (count or 0) + 1), "trie-totals")
    above = F.coalesce(F.sum("saved").over(Window.partitionBy("first").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    start = totals.select(F.col("rank").alias("first"), (F.col("saved_to") - F.col("saved")).alias("saved_from"), (F.col("leaves_to") - F.col("leaf")).alias("leaves_from"))
    end = totals.select(F.col("rank").alias("last"), "saved_to", "leaves_to")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    trie = nodes.withColumn("above", above).join(start, "first").join(end, "last").join(children, "node", "left").join(parents, "parent", "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        (F.col("leaves_to") - F.col("leaves_from")).alias("n_leaves"),
        (F.col("saved_to") - F.col("saved_from") - F.col("above")).alias("saved_tokens"), "ends")
    return trie, listed.select(F.col("sequence").alias("ends"), "conv_id")


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's comma-joined ids, which arrive in order; only the digest's state is kept."""
    current, digest = None, None
    for batch in batches:
        ends, ids, done = batch.column(0).to_pylist(), batch.column(1).to_pylist(), []
        start = 0
        for i in range(1, len(ends) + 1):
            if i == len(ends) or ends[i] != ends[start]:
                listed = ",".join(map(str, ids[start:i])).encode()
                if ends[start] == current:
                    digest.update(b"," + listed)
                else:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = ends[start], hashlib.sha256(listed)
                start = i
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), (pa.binary(), pa.string()))], ["ends", "ends_sha256"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([digest.hexdigest()])], ["ends", "ends_sha256"])


def node_report(trie: DataFrame, members: DataFrame) -> DataFrame:
    """The trie's nodes, each with a digest of the conversations that end there.

    One digest covers all copies of a conversation, so their ids pass through
    one task, as a stream of which it keeps nothing.
    """
    digests = members.repartition("ends").sortWithinPartitions("ends", "conv_id").mapInArrow(_list_digests, "ends binary, ends_sha256 string")
    return trie.join(digests, "ends", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
