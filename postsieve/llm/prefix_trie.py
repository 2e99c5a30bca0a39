"""Build a trie of shared conversation prefixes to measure potential prefix cache savings.

Conversations are sorted by their turns, so those with a common prefix are adjacent. Each adjacent
pair forms an edge whose depth is the length of their longest common prefix. Union-find processes
the edges deepest first, and every merge corresponds to a branching node of the trie.

Each task processes one range partition. It finalises all nodes except those on the paths to its
first and last conversations, which other partitions may share. Its forest is contracted to these
two boundary paths, and the forests of adjacent partitions are merged likewise until one remains.

Each row holds at most one *segment* (or *leg*) of a conversation, a fixed number of turns. A
segment is rooted at the node where the previous one ends, so segments at all depths can be sorted
and merged together.
"""

import hashlib
import math
from collections.abc import Generator, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsieve.llm.shuffles import lookup_join, with_group_row_index
from postsieve.llm.tasks import map_records, encode_utf8
from postsieve.operators.frames import join_null_safe, union_all
from postsieve.scratch import materialize_and_clean_up, stashed
from postsieve.session import SHUFFLE_PARTITIONS

# A path is encoded as a header (the id and depth of its start node) followed by one step per
# turn: a digest of the role and text, and the text's size in bytes.
_DIGEST_BYTES = 16
_DEPTH_BYTES = 8
_SIZE_BYTES = 4
_HEAD = _DIGEST_BYTES + _DEPTH_BYTES
_STEP = _DIGEST_BYTES + _SIZE_BYTES
_ROOT_NODE_ID = bytes(_DIGEST_BYTES)
_SEGMENT_KEY = ["conv_id", "depth"]
_CONTRACTION_BATCH_BYTES = 1 << 20
_IDS_PER_CHUNK = 1 << 14
_COUNTS_SCHEMA = (
    "conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long"
)
# A row is a finalised node if its path is null, and an open branch otherwise.
_NODE_ROW_SCHEMA = f"node binary, parent binary, depth long, {_COUNTS_SCHEMA}, path binary, is_end boolean, part long"


@dataclass(frozen=True)
class PrefixTrie:
    """A trie's ``nodes``, and ``endings``, which maps each ``conv_id`` to its terminal ``node``.

    Each node has an id (``node``), a ``parent`` id and a ``depth`` in turns. ``conv_id`` and
    ``parent_conv_id`` are the smallest ids of the conversations passing through the node and its
    parent. ``n_convs`` counts its conversations, ``n_children`` its children, and ``n_leaves`` the
    leaves in its subtree, itself included. ``saved_bytes`` is the amount of text the subtree saves
    by storing each turn once instead of once per conversation.
    """

    nodes: DataFrame
    endings: DataFrame
    _turns: DataFrame

    def with_turns(self) -> DataFrame:
        """Return the nodes with the ``role`` and ``text`` of their last turn (null for the root).

        Together with ``endings``, these rows encode all conversations, storing shared turns once.
        """
        normalized_cols = {
            name: encode_utf8(name).cast("string") for name in ("role", "text")
        }
        indexed = with_group_row_index(
            self._turns.withColumns(normalized_cols),
            "conv_id",
            ["turn", *normalized_cols],
        )
        turns = indexed.select(
            "conv_id", (F.col("place") + 1).alias("depth"), *normalized_cols
        )
        return join_null_safe(self.nodes, turns, ["conv_id", "depth"], "left")

    def with_ending_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a hash of the conversation ids ending at each.

        Ids are sorted ascending and comma-joined into chunks in parallel. Only the hashing is
        sequential, one chunk at a time. Null ids are excluded.
        """

        def hash_chunks(rows: Iterator[dict]) -> Iterator[tuple]:
            for node, node_chunks in groupby(rows, lambda row: row["node"]):
                hasher = hashlib.sha256()
                for index, chunk in enumerate(node_chunks):
                    hasher.update((b"," if index else b"") + chunk["ids"].encode())
                yield node, hasher.hexdigest()

        sort_keys = ("node", "conv_id")
        sorted_endings = (
            self.endings.dropna()
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        chunk_id = F.call_function(
            "div", F.monotonically_increasing_id(), F.lit(_IDS_PER_CHUNK)
        )
        ids = F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")
        chunks = (
            sorted_endings.withColumn("piece", chunk_id)
            .groupBy("node", "piece")
            .agg(ids)
        )
        chunks_by_node = chunks.repartition("node").sortWithinPartitions(
            "node", "piece"
        )
        digests = map_records(
            chunks_by_node, hash_chunks, "node binary, ends_sha256 string"
        )
        empty_digest = hashlib.sha256().hexdigest()
        return self.nodes.join(digests, "node", "left").fillna(
            {"ends_sha256": empty_digest}
        )


def build_prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    fan_in: int = 256,
    leg_turns: int = 512,
) -> PrefixTrie:
    """Build a trie from ``conv_id, turn, role, text`` rows, with one node per distinct prefix.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and text. Every row counts
    as a turn, including duplicates, and a null role or text is treated as empty. Rows with a null
    ``conv_id`` form one conversation, whose id sorts last. ``conv_ids`` may include conversations
    with no turns; these end at the root. Other columns are ignored, and empty input gives no nodes.

    Texts of any length are hashed in full, and conversation lengths may be arbitrarily skewed.
    Conversations are shuffled in rows of up to ``leg_turns`` turns at 20 bytes per turn, and no
    task merges more than ``fan_in`` forests. Neither setting affects the trie's shape or counts.
    """
    if fan_in < 2 or leg_turns < 1:
        raise ValueError(
            "at least two forests must be merged at a time, and a leg needs a turn"
        )
    turns = turns.select("conv_id", "turn", "role", "text")
    segments = materialize_and_clean_up(
        lambda: _chain_segments(
            _split_into_segments(turns, conv_ids, leg_turns), leg_turns
        )
    )

    def compute_nodes() -> DataFrame:
        forest = _build_nodes(
            _with_subtree_totals(segments.drop("node"), fan_in), fan_in
        )
        return _with_parents(forest.filter("depth = 0 OR parent IS NOT NULL"))

    endings = segments.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    return PrefixTrie(materialize_and_clean_up(compute_nodes), endings, turns)


def _short_digest(content: Column | str) -> Column:
    return F.substring(F.unhex(F.sha2(content, 256)), 1, _DIGEST_BYTES)


def _as_bytes(number: Column | str, size: int) -> Column:
    return F.unhex(F.lpad(F.hex(number), 2 * size, "0"))


def _split_into_segments(
    turns: DataFrame, conv_ids: DataFrame | None, leg_turns: int
) -> DataFrame:
    """Return ``conv_id, depth, steps`` per segment. Texts are shuffled only to break ties."""
    role = encode_utf8("role")
    text = encode_utf8("text")
    size = _as_bytes(F.length(text), _SIZE_BYTES)
    step = F.concat(_short_digest(F.concat(role, text, size)), size)
    turn_key = F.xxhash64("conv_id", "turn")
    key_counts = turns.groupBy(turn_key.alias("slot")).agg(F.count("*").alias("uses"))
    ties = stashed(key_counts.filter("uses > 1").withColumn("is_tied", F.lit(True)))
    tie_break = F.when(F.col("is_tied"), F.struct(role, text)).alias("tie_break")
    flagged_turns = lookup_join(turns, ties, {"slot": turn_key}, step)
    steps = flagged_turns.select("conv_id", "turn", tie_break, step.alias("step"))
    indexed = with_group_row_index(steps, "conv_id", ["turn", "tie_break"])
    if conv_ids is not None:
        indexed = union_all([indexed, conv_ids.select("conv_id")])
    turn_index = F.col("place")
    depth = F.zeroifnull(turn_index - turn_index % leg_turns).alias("depth")
    segment_steps = F.collect_list(
        F.when(F.isnotnull(turn_index), F.struct(turn_index, "step"))
    )
    # Strings are concatenated bytewise, so the cast is safe for arbitrary binary data.
    packed_steps = F.array_join(
        F.sort_array(segment_steps)["step"].cast("array<string>"), ""
    ).cast("binary")
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    return stashed(indexed.groupBy(conv_id, depth).agg(packed_steps.alias("steps")))


def _chain_segments(legs: DataFrame, leg_turns: int) -> DataFrame:
    """Compute each segment's ``path`` and end ``node``, chaining only the segments' digests."""

    def chain_digests(rows: Iterator[dict]) -> Iterator[tuple]:
        for conv_id, segments in groupby(rows, lambda row: row["conv_id"]):
            start_id = _ROOT_NODE_ID
            for segment in segments:
                start_id = _node_id(start_id, segment["digest"])
                yield conv_id, segment["depth"] + leg_turns, start_id

    full_segments = legs.filter(F.length("steps") == leg_turns * _STEP)
    digests = full_segments.select(
        *_SEGMENT_KEY, _short_digest("steps").alias("digest")
    )
    sorted_digests = digests.repartition("conv_id").sortWithinPartitions(*_SEGMENT_KEY)
    start_nodes = map_records(
        sorted_digests, chain_digests, "conv_id long, depth long, top binary"
    )
    start_id = F.coalesce("top", F.lit(_ROOT_NODE_ID))
    end_id = F.when(
        F.length("steps") > 0, _short_digest(F.concat(start_id, _short_digest("steps")))
    )
    path = F.concat(start_id, _as_bytes("depth", _DEPTH_BYTES), "steps")
    joined = join_null_safe(legs, stashed(start_nodes), _SEGMENT_KEY, "left")
    return joined.select(
        *_SEGMENT_KEY, path.alias("path"), end_id.otherwise(start_id).alias("node")
    )


def _with_subtree_totals(legs: DataFrame, fan_in: int) -> DataFrame:
    """Add to each segment its conversation's contribution to the totals below its end node.

    The non-initial segments form a forest. Each tree's totals are attributed to its smallest
    ``conv_id``, and the tree replaces one leaf of its parent tree.
    """
    continuations = legs.filter("depth > 0")
    if continuations.isEmpty():
        return legs
    roots = _build_nodes(continuations, fan_in).filter("parent IS NULL")
    bottom_up_window = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    descendants_window = bottom_up_window.rowsBetween(Window.unboundedPreceding, -1)
    n_children = F.lag("n_children").over(bottom_up_window)
    total_cols = {
        "n_children": n_children,
        "n_leaves": F.sum(F.col("n_leaves") - 1).over(descendants_window)
        + F.isnotnull(n_children).cast("long"),
        "saved_bytes": F.sum("saved_bytes").over(descendants_window),
    }
    with_totals = join_null_safe(
        legs.select(_SEGMENT_KEY), roots, _SEGMENT_KEY, "left"
    ).withColumns(total_cols)
    totals = stashed(
        with_totals.filter("saved_bytes IS NOT NULL").select(*_SEGMENT_KEY, *total_cols)
    )
    return join_null_safe(legs, totals, _SEGMENT_KEY, "left").fillna(
        0, list(total_cols)
    )


def _build_nodes(legs: DataFrame, fan_in: int) -> DataFrame:
    """Build one tree per distinct segment start node. Each root has a null ``parent``."""
    n_partitions = int(legs.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    sort_keys = ("path", "conv_id")
    partitioned = (
        legs.drop("depth")
        .repartitionByRange(n_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    partitioned = partitioned.withColumn("part", F.spark_partition_id())
    levels = [stashed(map_records(partitioned, _contract_partition, _NODE_ROW_SCHEMA))]
    n_partitions = (levels[0].select(F.max("part")).first()[0] or 0) + 1
    while n_partitions > 1 or len(levels) == 1:
        n_partitions = math.ceil(n_partitions / fan_in)
        forests = levels[-1].filter("path IS NOT NULL").drop("node", "parent", "depth")
        forests = forests.withColumn("part", F.expr(f"part div {fan_in}"))
        merge_groups = forests.repartition("part").sortWithinPartitions("part")
        levels.append(
            stashed(
                map_records(
                    merge_groups,
                    partial(_merge_partitions, n_partitions == 1),
                    _NODE_ROW_SCHEMA,
                )
            )
        )
    return union_all(levels).filter("path IS NULL").drop("path", "is_end", "part")


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``, looking up only parents shared by multiple conversations.

    A parent with a single conversation has the same ``conv_id`` as its child.
    """
    shared_nodes = nodes.filter("n_convs > 1 AND n_children > 0")
    parents = shared_nodes.selectExpr(
        "node", "conv_id AS parent_conv_id", "n_children AS uses"
    )
    joined = lookup_join(nodes, parents, {"node": F.col("parent")}, F.col("node"))
    parent_conv_id = F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id"))
    return joined.withColumn("parent_conv_id", parent_conv_id)


@dataclass(slots=True)
class _Branch:
    """A partial aggregate for the node at ``path``, over its conversations and finalised children."""

    path: bytes
    conv_id: int | None
    n_convs: int = 1
    n_children: int = 0
    n_leaves: int = 0
    saved_bytes: int = 0
    is_end: bool = True

    def counts(self) -> tuple:
        return (
            self.conv_id,
            self.n_convs,
            self.n_children,
            self.n_leaves,
            self.saved_bytes,
        )

    def absorb(self, other: "_Branch") -> None:
        """Merge in another partial aggregate for the same node."""
        self.conv_id = min({self.conv_id, other.conv_id} - {None}, default=None)
        self.n_convs += other.n_convs
        self.n_children += other.n_children
        self.n_leaves += other.n_leaves
        self.saved_bytes += other.saved_bytes
        self.is_end |= other.is_end

    def climb(self, to_depth: int) -> Iterator[tuple]:
        """Finalise and yield the nodes below ``to_depth``, then move up to the ancestor there.

        A ``to_depth`` of -1 finalises the whole path.
        """
        header = self.path[:_HEAD]
        steps = self.path[_HEAD:]
        current_depth = len(steps) // _STEP
        start_depth = int.from_bytes(header[_DIGEST_BYTES:])
        if current_depth == to_depth:
            return
        ids = _prefix_ids(header[:_DIGEST_BYTES], steps, to_depth)
        for depth in range(current_depth, to_depth, -1):
            text_size = int.from_bytes(
                steps[depth * _STEP - _SIZE_BYTES : depth * _STEP]
            )
            self.saved_bytes += (self.n_convs - 1) * text_size
            self.n_leaves = self.n_leaves or 1
            yield ids.pop(), ids[
                -1
            ], start_depth + depth, *self.counts(), None, None, None
            self.n_children = 1
        self.path, self.is_end = header + steps[: max(to_depth, 0) * _STEP], False


def _node_id(start_id: bytes, digest: bytes) -> bytes:
    """Return the id of the node reached from ``start_id`` by the steps with the given digest."""
    return hashlib.sha256(start_id + digest[:_DIGEST_BYTES]).digest()[:_DIGEST_BYTES]


def _prefix_ids(start_id: bytes, steps: bytes, from_depth: int) -> list[bytes | None]:
    """Return a path's node ids from ``from_depth`` on; the start node's parent (-1) is ``None``."""
    start_offset = max(from_depth, 0) * _STEP
    hasher = hashlib.sha256(steps[:start_offset])
    ids = [None] * (from_depth < 0)
    for offset in range(start_offset, len(steps) + 1, _STEP):
        ids.append(_node_id(start_id, hasher.digest()) if offset else start_id)
        hasher.update(steps[offset : offset + _STEP])
    return ids


def _common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the number of leading steps two paths share, or -1 if their start nodes differ."""
    if left[: _HEAD + _STEP] != right[: _HEAD + _STEP]:
        return 0 if left[:_HEAD] == right[:_HEAD] else -1
    size = min(len(left), len(right))
    mismatches = np.frombuffer(left, np.uint8, size) != np.frombuffer(
        right, np.uint8, size
    )
    return (int(np.append(mismatches, True).argmax()) - _HEAD) // _STEP


def _contract_branches(
    branches: list[_Branch], is_all: bool
) -> Generator[tuple, None, list[_Branch]]:
    """Merge branches, yielding finalised nodes and returning the branches that remain open."""
    branches = sorted(branches, key=lambda branch: branch.path)
    paths = [branch.path for branch in branches]
    terminal_paths = [branch.path for branch in branches if branch.is_end]
    boundary_paths = [] if is_all else terminal_paths[:1] + terminal_paths[-1:]
    open_depths = [
        max(
            (_common_prefix_length(path, boundary) for boundary in boundary_paths),
            default=-1,
        )
        for path in paths
    ]
    edges = (
        (_common_prefix_length(*pair), left)
        for left, pair in enumerate(pairwise(paths))
    )
    parents = list(range(len(branches)))

    def find_root(index: int) -> int:
        while parents[index] != index:
            parents[index] = parents[parents[index]]
            index = parents[index]
        return index

    for depth, left in sorted(edges, reverse=True):
        if depth > open_depths[left]:
            left_root = find_root(left)
            right_root = find_root(left + 1)
            yield from branches[left_root].climb(depth)
            yield from branches[right_root].climb(depth)
            branches[left_root].absorb(branches[right_root])
            parents[right_root] = left_root
    open_branches = {}
    for index, branch in enumerate(branches):
        if parents[index] == index:
            yield from branch.climb(open_depths[index])
            if (
                open_depths[index] >= 0
                and open_branches.setdefault(branch.path, branch) is not branch
            ):
                open_branches[branch.path].absorb(branch)
    return list(open_branches.values())


def _contract_partition(legs: Iterator[dict]) -> Iterator[tuple]:
    """Contract a partition's sorted segments in batches of bounded size."""
    forest, batch_bytes, partition_id = [], 0, 0
    for segment in legs:
        partition_id = segment.pop("part")
        forest.append(_Branch(**segment))
        batch_bytes += len(segment["path"])
        if batch_bytes >= _CONTRACTION_BATCH_BYTES:
            forest, batch_bytes = (
                yield from _contract_branches(forest, is_all=False)
            ), 0
    yield from _open_branch_rows(
        (yield from _contract_branches(forest, is_all=False)), partition_id
    )


def _merge_partitions(is_all: bool, branches: Iterator[dict]) -> Iterator[tuple]:
    for partition_id, group in groupby(branches, lambda branch: branch.pop("part")):
        open_branches = yield from _contract_branches(
            [_Branch(**branch) for branch in group], is_all
        )
        yield from _open_branch_rows(open_branches, partition_id)


def _open_branch_rows(
    branches: Iterable[_Branch], partition_id: int
) -> Iterator[tuple]:
    return (
        (None, None, None, *branch.counts(), branch.path, branch.is_end, partition_id)
        for branch in branches
    )
