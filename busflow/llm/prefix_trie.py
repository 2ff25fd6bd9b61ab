"""The trie of conversation prefixes: which conversations begin alike, and what sharing their turns saves.

A conversation is a row of turn ids of fixed width, most significant byte first,
so conversations in byte order stand in the order of their turns. They are cut
into ranges of that order; each range builds an adaptive radix tree. Only
depths between turns are nodes of the trie. Nodes that reach over the edge of a
range are added up afterwards.
"""

from __future__ import annotations

import hashlib
from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from busflow.llm.common import read_table
from busflow.session import materialize, ship_to_workers

#: Bytes of a turn id: 12 of a hash of role and text, then the text's number of code points.
WIDTH = 16
#: Conversation ids written as one piece of text before the pieces of a node are hashed in order.
PIECE = 4096
#: Nodes that lie in several ranges are sent to all tasks up to this number, and joined by shuffle beyond it.
BROADCAST_NODES = 200_000
NO_ENDS = hashlib.sha256().hexdigest()


class RadixNode:
    """A node of an adaptive radix tree.

    ``part`` holds the bytes between the branch that leads here and this node.
    Up to 16 children stand beside their sorted bytes, up to 48 behind a table of
    256 slots, and more directly in a list of 256.
    """

    __slots__ = ("part", "value", "keys", "children")

    def __init__(self, part: bytes = b"", value=None, keys: bytearray | None = None, children: list | None = None):
        self.part, self.value = part, value
        self.keys = bytearray() if children is None else keys
        self.children = [] if children is None else children

    def child(self, byte: int) -> RadixNode | None:
        if self.keys is None:
            return self.children[byte]
        if len(self.keys) == 256:
            slot = self.keys[byte]
            return self.children[slot - 1] if slot else None
        at = self.keys.find(byte)
        return self.children[at] if at >= 0 else None

    def add(self, byte: int, child: RadixNode) -> None:
        if self.keys is not None and len(self.children) == (48 if len(self.keys) == 256 else 16):
            self._grow()
        if self.keys is None:
            self.children[byte] = child
        elif len(self.keys) == 256:
            self.children.append(child)
            self.keys[byte] = len(self.children)
        else:
            at = bisect(self.keys, byte)
            self.keys.insert(at, byte)
            self.children.insert(at, child)

    def _grow(self) -> None:
        branches = list(self.branches())
        if len(branches) == 16:
            self.keys = bytearray(256)
            for slot, (byte, _) in enumerate(branches, 1):
                self.keys[byte] = slot
        else:
            self.keys, self.children = None, [None] * 256
            for byte, child in branches:
                self.children[byte] = child

    def branches(self) -> Iterator[tuple[int, RadixNode]]:
        """Bytes and children in byte order."""
        if self.keys is None:
            return ((byte, child) for byte, child in enumerate(self.children) if child)
        if len(self.keys) == 256:
            return ((byte, self.children[slot - 1]) for byte, slot in enumerate(self.keys) if slot)
        return zip(self.keys, self.children, strict=True)


def insert(root: RadixNode, key: bytes, value) -> None:
    """Put ``value`` at ``key``, splitting a compressed part where the key leaves it."""
    node, at = root, 0
    while True:
        part = node.part
        same = len(part) if key.startswith(part, at) else next(
            i for i, byte in enumerate(part) if at + i == len(key) or key[at + i] != byte)
        if same < len(part):
            below = RadixNode(part[same + 1:], node.value, node.keys, node.children)
            node.part, node.value, node.keys, node.children = part[:same], None, bytearray(), []
            node.add(part[same], below)
        at += same
        if at == len(key):
            node.value = value
            return
        child = node.child(key[at])
        if child is None:
            node.add(key[at], RadixNode(key[at + 1:], value))
            return
        node, at = child, at + 1


@dataclass(slots=True)
class Level:
    """What is known so far about one node of the trie, on the way through its subtree."""

    size: int  # code points of its last text
    before: bool  # whether the range before this one has the node too
    after: bool
    key: object = None  # running hash of the turns, for nodes of several ranges
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    read: int = 0  # code points of all members' turns from here on
    stored: int = 0  # code points of the nodes from here on, each once
    ends: str | None = None
    inner: bool = False
    rows: list[int] = field(default_factory=list)

    @property
    def open(self) -> bool:
        return self.before or self.after

    def take(self, conv_id: int, n_convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs


NODE = pa.schema([("node_key", pa.binary()), ("parent_key", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()),
                  ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
                  ("n_leaves", pa.int64()), ("read", pa.int64()), ("stored", pa.int64()), ("ends_sha256", pa.string())])
NODE_DDL = ("node_key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
            "n_children long, n_leaves long, read long, stored long, ends_sha256 string")


def trie_nodes(root: RadixNode, before: bytes | None, after: bytes | None) -> list[list]:
    """Rows of ``NODE`` for the members in the tree, children first.

    ``before`` and ``after`` are the paths next to this range; both are in the
    tree, without members. A node on the way to one of them has a ``node_key``,
    and its row holds this range's share only.
    """
    rows: list[list] = []
    path = bytearray()
    top = Level(0, before is not None, after is not None)
    top.key = hashlib.blake2b(digest_size=16)
    levels = [top]

    def enter() -> None:
        above, start = levels[-1], (len(levels) - 1) * WIDTH
        turn = bytes(path[start:start + WIDTH])
        level = Level(int.from_bytes(turn[-4:], "big"), above.before and before[start:start + WIDTH] == turn,
                      above.after and after[start:start + WIDTH] == turn)
        if level.open:
            level.key = above.key.copy()
            level.key.update(turn)
        levels.append(level)

    def leave() -> None:
        level = levels.pop()
        above = levels[-1] if levels else None
        if above:
            above.inner = True
        if not level.n_convs:
            return
        level.read += level.n_convs * level.size
        level.stored += 0 if level.before else level.size
        level.n_leaves += not level.inner
        if above:
            above.take(level.conv_id, level.n_convs)
            above.n_children += not level.before
            above.n_leaves += level.n_leaves
            above.read += level.read
            above.stored += level.stored
            above.rows.append(len(rows))
        if not level.open:
            for row in level.rows:
                rows[row][4] = level.conv_id
        rows.append([level.key.digest() if level.open else None, above.key.digest() if above and above.open else None,
                     level.conv_id, len(levels), None, level.n_convs, level.n_children, level.n_leaves, level.read,
                     level.stored, level.ends])

    todo: list[tuple[bytes, RadixNode] | int] = [(b"", root)]
    while todo:
        step = todo.pop()
        if isinstance(step, int):  # back from a subtree
            while len(levels) > step // WIDTH + 1:
                leave()
            del path[step:]
            continue
        branch, node = step
        todo.append(len(path))
        path += branch + node.part
        while len(levels) <= len(path) // WIDTH:
            enter()
        if node.value:
            conv_id, n_convs, levels[-1].ends = node.value
            levels[-1].take(conv_id, n_convs)
        todo += [(bytes([byte]), child) for byte, child in node.branches()]
    leave()
    return rows


BEFORE, AFTER = -2, -1


def _build(group: pa.Table) -> pa.Table:
    """The trie nodes of one range of ``path, piece, conv_id, n_convs, ids``, with the paths next to it."""
    paths, pieces, first, n_convs, ids = (group[c].to_pylist() for c in ("path", "piece", "conv_id", "n_convs", "ids"))
    next_to = {BEFORE: None, AFTER: None}
    root, members = RadixNode(), {}
    for i in sorted(range(len(paths)), key=lambda i: (paths[i], pieces[i])):
        if not n_convs[i]:
            next_to[pieces[i]] = paths[i]
            insert(root, paths[i], None)
        elif paths[i] in members:
            own = members[paths[i]]
            own[0], own[1] = min(own[0], first[i]), own[1] + n_convs[i]
            own[2].update(b"," + ids[i].encode())
        else:
            members[paths[i]] = [first[i], n_convs[i], hashlib.sha256(ids[i].encode())]
    for path, (conv_id, n, ends) in members.items():
        insert(root, path, (conv_id, n, ends.hexdigest()))
    rows = trie_nodes(root, next_to[BEFORE], next_to[AFTER])
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), NODE, strict=True)], schema=NODE)


def turn_id(role: Column, text: Column) -> Column:
    """A turn's id in hexadecimal; equal roles and texts have equal ids."""
    mark = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    return F.concat(F.upper(F.substring(mark, 1, 2 * WIDTH - 8)), F.lpad(F.hex(F.length(text)), 8, "0"))


def turn_sequences(df: DataFrame) -> DataFrame:
    """``conv_id, turns`` (turn ids in order) from rows of ``conv_id, turn, role, text``.

    Turns without a number come first; turns of the same number follow by role,
    then text, and repeated rows are turns of their own. Null roles and texts are
    empty. Rows without a ``conv_id`` belong to no conversation.
    """
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    turns = (df.where("conv_id is not null").select("conv_id", "turn", role, text)
             .select("conv_id", F.row_number().over(in_order).alias("place"), turn_id(F.col("role"), F.col("text")).alias("id")))
    return (turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "id"))).alias("turns"))
            .select("conv_id", F.col("turns.id").alias("turns")))


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """The nodes of the trie of ``conv_id, turns``, one row for every distinct beginning.

    A node is named by ``conv_id``, its smallest member, and ``depth``, so its
    last text is that conversation's turn number ``depth``. ``n_convs`` counts
    the conversations that begin this way, ``n_children`` the ways to go on,
    ``n_leaves`` the nodes below without any. ``saved_tokens`` is what the subtree
    saves, in code points, if each shared turn is read once. ``ends_sha256``
    is the hash of the ids that end here, ascending and joined by commas.

    Ids are distinct. Equal conversations are one path, however many there are;
    conversations without turns end at the root; an empty input gives no rows. One task holds
    the paths of one range, and a path has 16 bytes for each turn.
    """
    ship_to_workers()
    conv_id = F.col("conv_id").cast("long")
    pieces = (sequences.select(F.unhex(F.array_join("turns", "")).alias("path"), conv_id.alias("conv_id"))
              .groupBy("path", F.floor(F.col("conv_id") / PIECE).alias("piece"))
              .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                   F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    # Written once: ranges and their neighbours must see the same cuts.
    ranged = materialize(pieces.repartitionByRange("path").withColumn("range", F.spark_partition_id()), "trie-ranges")
    ranges = ranged.groupBy("range").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    in_order = Window.orderBy("range")  # one row per range
    next_to = ranges.select("range", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after"))
    marks = [next_to.where(F.col(side).isNotNull()).select(
        F.col(side).alias("path"), F.lit(piece).cast("long").alias("piece"), F.lit(0).cast("long").alias("conv_id"),
        F.lit(0).cast("long").alias("n_convs"), F.lit("").alias("ids"), "range")
        for side, piece in (("before", BEFORE), ("after", AFTER))]
    found = materialize(ranged.unionByName(marks[0]).unionByName(marks[1])
                        .groupBy("range").applyInArrow(_build, NODE_DDL), "trie-nodes")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "read", "stored")]
    shared = materialize(found.where("node_key is not null").groupBy("node_key")
              .agg(F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
                   *sums, F.max("ends_sha256").alias("ends_sha256"))
              .withColumn("parent_conv_id", F.lit(None).cast("long")), "shared-nodes")
    parents = shared.select(F.col("node_key").alias("parent_key"), F.col("conv_id").alias("shared_parent"))
    if parents.count() <= BROADCAST_NODES:  # a few per range; the root alone may have most nodes as children
        parents = F.broadcast(parents)
    return (found.where("node_key is null").unionByName(shared).join(parents, "parent_key", "left")
            .select("conv_id", "depth", F.coalesce("parent_conv_id", "shared_parent").alias("parent_conv_id"), "n_convs",
                    "n_children", "n_leaves", (F.col("read") - F.col("stored")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")))


def branch_from_family_heads(sequences: DataFrame, family: int = 100, most: int = 5) -> DataFrame:
    """Let every conversation begin with turns of the first one of its family of ``family`` ids.

    A checksum of the id tells how many turns, 0 to ``most``, come from there in
    place of its own. If the first one is missing, none do.
    """
    conv_id = F.col("conv_id")
    heads = sequences.where(conv_id % family == 0).select(conv_id.alias("head"), F.slice("turns", 1, most).alias("start"))
    taken = (F.crc32(conv_id.cast("string").cast("binary")) % (most + 1)).cast("int")
    own = F.slice("turns", taken + 1, F.size("turns"))
    return (sequences.join(heads, conv_id - conv_id % family == F.col("head"), "left")
            .select("conv_id", F.concat(F.coalesce(F.slice("start", F.lit(1), taken), F.array().cast("array<string>")), own)
                    .alias("turns")))


def conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """Shared beginnings of all conversations, each branching off the first one of its family."""
    return prefix_trie(branch_from_family_heads(turn_sequences(read_table(spark, folder, "conversations"))))
