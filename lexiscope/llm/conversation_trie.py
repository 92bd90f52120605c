"""The prefix trie of all conversations: what a cache of shared openings would save.

Distinct conversations are sorted by their turns and dealt into ranges.  Each
range becomes a ternary search tree over the numbers of its turns, with the
middle conversation inserted first, so it stays balanced.  Only nodes on the
first and last path of a range can have further members in other ranges; their
parts are merged afterwards, and all other nodes are final at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.llm.near_duplicates import stored

HISTORIES_EVERY, MOST_SHARED_TURNS = 5, 8
# Enough of a text to order turns of equal number and role; a hash of the whole turn settles the rest.
PREFIX_CHARACTERS = 64
# Ranges part conversations by so many turns; those equal up to there stay together.
RANGE_TURNS = 16
TURNS_PER_TREE = 100_000
NO_MEMBERS = hashlib.sha256().hexdigest()
DISTINCT = "turns array<string>, sizes array<bigint>, n_convs bigint, conv_id bigint, ends_sha256 string"
NODES = ("path array<string>, above array<string>, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
         "n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string, size bigint")
NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns`` in order, each with the ``key`` of its role and text and the text's ``size`` in bytes.

    Turns are ordered by number, NULL first, and equal numbers by role and text.
    A NULL role or text is empty; rows with a NULL ``conv_id`` belong to no
    conversation and are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    key = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct("turn", role.alias("role"), F.left(text, F.lit(PREFIX_CHARACTERS)).alias("prefix"), key.alias("key"),
                    F.octet_length(text).cast("bigint").alias("size"))
    rows = conversations.filter(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("bigint").alias("conv_id"), turn.alias("turn"))
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.transform("turns", lambda t: F.struct(t["key"].alias("key"), t["size"].alias("size"))).alias("turns"))


def with_shared_histories(ordered: DataFrame) -> DataFrame:
    """Conversations as a model is asked them again: with the opening turns of the one their group starts with.

    A group is five consecutive ids.  The checksum of an id says how many turns, up
    to eight, it takes from the group's first conversation; its own turns follow
    after as many.
    """
    first = F.col("conv_id") - F.col("conv_id") % HISTORIES_EVERY
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % (MOST_SHARED_TURNS + 1)).cast("int")
    openings = ordered.filter(F.col("conv_id") == first).select(
        F.col("conv_id").alias("first"), F.slice("turns", 1, MOST_SHARED_TURNS).alias("opening"))
    joined = ordered.withColumn("first", first).join(openings, "first", "left")
    opening = F.coalesce(F.slice("opening", F.lit(1), taken), F.slice("turns", 1, 0))
    return joined.select("conv_id", F.concat(opening, F.slice("turns", taken + 1, F.size("turns"))).alias("turns"))


def distinct_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct conversation, from rows that come sorted by ``same`` and ``conv_id``.

    The checksum of the members' ids is carried from row to row, so a conversation
    with any number of copies needs no more memory.
    """
    same, first, members, digest = None, None, 0, hashlib.sha256()

    def row() -> list[dict]:
        return [] if first is None else [first | {"n_convs": members, "ends_sha256": digest.hexdigest()}]

    schema = pa.schema([("turns", pa.list_(pa.string())), ("sizes", pa.list_(pa.int64())), ("n_convs", pa.int64()),
                        ("conv_id", pa.int64()), ("ends_sha256", pa.string())])
    for batch in batches:
        done = []
        keys, ids = batch.column("same").to_pylist(), batch.column("conv_id").to_pylist()
        for at, (key, conv_id) in enumerate(zip(keys, ids, strict=True)):
            if key != same:
                done += row()
                same, members, digest = key, 0, hashlib.sha256()
                first = {"turns": batch.column("turns")[at].as_py(), "sizes": batch.column("sizes")[at].as_py(), "conv_id": conv_id}
            digest.update(f",{conv_id}".encode() if members else str(conv_id).encode())
            members += 1
        yield pa.RecordBatch.from_pylist(done, schema)
    yield pa.RecordBatch.from_pylist(row(), schema)


class Conversation(NamedTuple):
    turns: list[str]
    sizes: list[int]
    n_convs: int
    conv_id: int
    ends_sha256: str


def middle_first(count: int) -> Iterator[int]:
    """0 to ``count - 1``, every range's middle before its halves."""
    ranges = [(0, count)]
    for start, end in ranges:
        if start < end:
            middle = (start + end) // 2
            yield middle
            ranges += [(start, middle), (middle + 1, end)]


class SearchTree:
    """A ternary search tree: ``lower`` and ``higher`` lead to other turns at a node's place, ``following`` to the next place.

    Node 0 is the start of all conversations, and a parent's number is below its children's.
    """

    def __init__(self, conversations: list[Conversation]):
        numbers = {turn: i for i, turn in enumerate(sorted({turn for c in conversations for turn in c.turns}))}
        self.turn, self.lower, self.higher, self.following = [-1], [0], [0], [0]
        self.parent, self.depth, self.size = [-1], [0], [0]
        self.members, self.smallest, self.ends = [0], [None], [NO_MEMBERS]
        self.last_nodes = [0] * len(conversations)
        for i in middle_first(len(conversations)):
            self.last_nodes[i] = self.insert(conversations[i], numbers)

    def insert(self, conversation: Conversation, numbers: dict[str, int]) -> int:
        node = 0
        self.count(node, conversation)
        for turn, size in zip(conversation.turns, conversation.sizes, strict=True):
            node = self.child(node, numbers[turn], size)
            self.count(node, conversation)
        self.ends[node] = conversation.ends_sha256
        return node

    def count(self, node: int, conversation: Conversation) -> None:
        self.members[node] += conversation.n_convs
        smallest = self.smallest[node]
        self.smallest[node] = conversation.conv_id if smallest is None else min(smallest, conversation.conv_id)

    def child(self, parent: int, turn: int, size: int) -> int:
        """The node of ``turn`` after ``parent``, added if it is new."""
        links, at = self.following, parent
        while links[at]:
            at = links[at]
            if self.turn[at] == turn:
                return at
            links = self.lower if turn < self.turn[at] else self.higher
        node = links[at] = len(self.turn)
        for values, value in ((self.turn, turn), (self.lower, 0), (self.higher, 0), (self.following, 0), (self.parent, parent),
                              (self.depth, self.depth[parent] + 1), (self.size, size), (self.members, 0), (self.smallest, None), (self.ends, NO_MEMBERS)):
            values.append(value)
        return node

    def path_to(self, node: int) -> Iterator[int]:
        while node >= 0:
            yield node
            node = self.parent[node]


def shared_turns(left: Conversation | None, right: Conversation | None) -> int:
    """How many opening turns two conversations share; next to another task's, as many as ranges may."""
    if left is None or right is None:
        return RANGE_TURNS
    pairs = zip(left.turns, right.turns)  # The shorter one ends the comparison.
    return next((i for i, (a, b) in enumerate(pairs) if a != b), min(len(left.turns), len(right.turns)))


def tree_nodes(conversations: list[Conversation], before: Conversation | None, after: Conversation | None) -> list[dict]:
    """The nodes of one range of sorted conversations, between its neighbours.

    Nodes that a neighbour may share carry their ``path`` and leave out what other
    such nodes below them hold; a final node below one of them has it as ``above``.
    """
    tree = SearchTree(conversations)
    open_nodes = {0: []}
    for at, neighbour in ((0, before), (-1, after)):
        shared = shared_turns(conversations[at], neighbour)
        open_nodes |= {node: conversations[at].turns[:tree.depth[node]] for node in tree.path_to(tree.last_nodes[at]) if tree.depth[node] <= shared}
    children, leaves, saved = ([0] * len(tree.turn) for _ in range(3))
    rows = []
    # Children come after their parents, so going backwards completes every subtree first.
    for node in reversed(range(len(tree.turn))):
        parent, is_open = tree.parent[node], node in open_nodes
        if not is_open:
            leaves[node] += children[node] == 0
            saved[node] += (tree.members[node] - 1) * tree.size[node]
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
        rows.append({
            "path": open_nodes.get(node), "above": None if is_open else open_nodes.get(parent), "conv_id": tree.smallest[node],
            "depth": tree.depth[node], "parent_conv_id": None if parent < 0 else tree.smallest[parent], "n_convs": tree.members[node],
            "n_children": children[node], "n_leaves": leaves[node], "saved_tokens": saved[node], "ends_sha256": tree.ends[node],
            "size": tree.size[node]})
    return rows


def trie_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of all trees of a partition of sorted conversations; one tree is in memory at a time."""
    schema = pa.schema([(name, pa.list_(pa.string()) if name in ("path", "above") else pa.string() if name == "ends_sha256" else pa.int64())
                        for name in (column.split()[0] for column in NODES.split(", "))])
    before, tree, turns = None, [], 0
    for batch in batches:
        for values in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            conversation = Conversation(*values)
            if turns >= TURNS_PER_TREE:
                yield pa.RecordBatch.from_pylist(tree_nodes(tree, before, conversation), schema)
                before, tree, turns = tree[-1], [], 0
            tree.append(conversation)
            turns += len(conversation.turns) + 1
    if tree:
        yield pa.RecordBatch.from_pylist(tree_nodes(tree, before, None), schema)


def merged_nodes(parts: DataFrame) -> DataFrame:
    """The nodes that several ranges share, put together; the rows have the columns of ``parts``."""
    whole = parts.groupBy("path", "depth").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.max("size").alias("size"), F.coalesce(F.max(F.when(F.col("ends_sha256") != NO_MEMBERS, F.col("ends_sha256"))), F.lit(NO_MEMBERS)).alias("ends_sha256"))
    whole = stored(whole.withColumn("above", F.when(F.col("depth") > 0, F.slice("path", F.lit(1), (F.col("depth") - 1).cast("int")))), "shared-nodes")
    below = whole.filter("depth > 0").groupBy(F.col("above").alias("path")).agg(F.count("*").alias("more"))
    whole = whole.join(below, "path", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    # Each node adds what is its own to all nodes above it.
    own_leaves = F.col("n_leaves") + (F.col("n_children") == 0).cast("int")
    own_saved = F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("size")
    sums = (whole.select(F.explode(F.transform(F.sequence(F.lit(0), F.col("depth").cast("int")), lambda d: F.slice("path", F.lit(1), d))).alias("path"),
                         own_leaves.alias("n_leaves"), own_saved.alias("saved_tokens"))
            .groupBy("path").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))
    return stored(whole.drop("n_leaves", "saved_tokens", "more").join(sums, "path"), "merged-nodes")


def prefix_trie(rebuilt: DataFrame) -> DataFrame:
    """A row per distinct opening of the conversations in ``conv_id``, ``turns`` (``key`` and ``size`` each).

    An opening's ``n_convs`` members start with it; the smallest of their ids names
    it.  ``n_leaves`` and ``saved_tokens`` cover all openings that continue it:
    a text is saved each time it need not be read again.  ``ends_sha256`` is the
    checksum of the ids of those conversations that end there.  Conversations
    without turns are members of the empty opening alone; without any
    conversation there is no row.
    """
    rows = rebuilt.select("conv_id", F.col("turns.key").alias("turns"), F.col("turns.size").alias("sizes")).withColumn("same", F.md5(F.array_join("turns", "").cast("binary")))
    distinct = rows.repartition("same").sortWithinPartitions("same", "conv_id").mapInArrow(distinct_conversations, DISTINCT)
    distinct = stored(distinct, "distinct-conversations")
    dealt = distinct.repartitionByRange(F.slice("turns", 1, RANGE_TURNS)).sortWithinPartitions("turns")
    parts = stored(dealt.mapInArrow(trie_parts, NODES), "trie-parts")
    merged = merged_nodes(parts.filter("path is not null"))
    final = parts.filter("path is null")
    parents = merged.select(F.col("path").alias("above"), F.col("conv_id").alias("merged_parent"))
    below_merged = final.filter("above is not null").unionByName(merged, allowMissingColumns=True).join(parents, "above", "left")
    return final.filter("above is null").select(*NODE_COLUMNS).unionByName(
        below_merged.drop("parent_conv_id").withColumnRenamed("merged_parent", "parent_conv_id").select(*NODE_COLUMNS))


def conversation_openings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trie of all conversations that share the histories of their groups."""
    ordered = stored(conversation_turns(spark.read.parquet(f"{tables_dir}/conversations.parquet")), "ordered-turns")
    return prefix_trie(with_shared_histories(ordered))
