"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and pivot distance tables.

If two fingerprints are within Hamming distance ``d``, their distances to any pivot differ by at
most ``d``. Each fingerprint is mapped to a vector of pivot distances, pairs that differ by more
than ``d`` in any coordinate are pruned, and the remaining candidates are verified exactly.

Tables are built per cell: a bucket of fingerprints that agree on a subset of bits. The subsets are
chosen so that every close pair shares a cell, which distributes the search without losing matches.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from postsieve.llm.arrays import slice_by_size, splitmix64
from postsieve.llm.shuffles import (
    document_key,
    partition_salt,
    lookup_join,
    salted_join,
)
from postsieve.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    temp_column_name,
    with_computed_columns,
)
from postsieve.operators.frames import union_all
from postsieve.operators.graphs import connected_components
from postsieve.scratch import stashed

HASH_SEED = 42
PIVOTS = splitmix64(np.arange(1, 33, dtype=np.uint64))
_ROWS_PER_TABLE = 20_000


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_size: int = 2_048,
) -> DataFrame:
    """Add the ``fingerprint`` of ``text`` (a signed long) and the ``component_id`` of its group.

    Groups are the connected components of fingerprints that differ in at most ``max_distance``
    bits. A group's id is its minimum ``doc_id``, and is null only if all its ids are null. Texts
    with no words, including nulls, have fingerprint zero and are matched normally. All rows are
    returned, and rows that share an id are still compared on their own full text. Empty input
    yields empty output, and the added columns overwrite existing columns of the same name.

    Cells with more than ``cell_size`` distinct fingerprints are split until they fit.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words)
    groups = _find_duplicate_groups(fingerprints, max_distance, cell_size).drop(
        "keeper"
    )
    grouped = salted_join(
        fingerprints, groups, {"fingerprint": F.col("fingerprint")}, F.col("doc_order")
    )
    component_id = F.coalesce("component_id", "doc_id").alias("component_id")
    row_count = F.col("rows").alias("uses")
    lookup_df = grouped.select(*document_key(), "fingerprint", component_id, row_count)
    return salted_join(docs, stashed(lookup_df), document_key(), partition_salt())


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_size: int = 2_048,
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` group: the one with the smallest id.

    Ties between different texts are broken by text hash. Repeated rows are deduplicated.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words)
    key = document_key()
    keep_col = temp_column_name("stays")
    groups = _find_duplicate_groups(fingerprints, max_distance, cell_size)
    fingerprint_key = {"fingerprint": F.col("fingerprint")}
    grouped = salted_join(
        fingerprints, groups, fingerprint_key, F.col("doc_order"), how="inner"
    )
    is_canonical = F.struct(*key) == F.col("keeper")
    duplicates = grouped.filter(~is_canonical | (F.col("rows") > 1))
    duplicates = duplicates.select(
        *key, is_canonical.alias(keep_col), F.col("rows").alias("uses")
    )
    duplicates = stashed(duplicates)
    unique_docs = (
        lookup_join(docs, duplicates, key, partition_salt())
        .filter(F.isnull(keep_col))
        .drop(keep_col)
    )
    repeated_docs = lookup_join(
        docs, duplicates.filter(keep_col), key, partition_salt(), "inner"
    ).drop(keep_col)
    row = F.struct("*")
    deduplicated = repeated_docs.groupBy(*key.values()).agg(
        F.min_by(row, F.to_json(row)).alias(keep_col)
    )
    return unique_docs.union(deduplicated.select(f"{keep_col}.*"))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed long: the bits set in over half of the XXH64 shingle hashes.

    Text is split on ASCII whitespace and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    is_set = 2 * bits.sum(axis=0, dtype=np.uint32) > len(hashes)
    return int(np.packbits(is_set, bitorder="little").view("<i8")[0])


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return the key, id, fingerprint and row count (``rows``) of each distinct document."""

    def compute_fingerprints(texts: pa.Array) -> Columns:
        return {
            "fingerprint": [
                fingerprint(text, shingle_words) for text in texts.to_pylist()
            ]
        }

    keyed = docs.select("doc_id", "text").withColumns(document_key())
    fingerprinted = with_computed_columns(
        keyed, compute_fingerprints, "fingerprint long"
    )
    grouped = fingerprinted.groupBy(*document_key(), "doc_id", "fingerprint")
    counts = grouped.agg(F.count("*").alias("rows"))
    return stashed(counts)


def _find_duplicate_groups(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Map each fingerprint in a multi-row group to the group's id and canonical document."""
    distinct = stashed(
        fingerprints.groupBy("fingerprint").agg(
            F.sum("rows").alias("uses"),
            F.min("doc_id").alias("component_id"),
            F.min(F.struct(*document_key())).alias("keeper"),
        )
    )
    edges = _links(_cells(distinct, max_distance, cell_size), max_distance)
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = stashed(
        distinct.join(components, "fingerprint", "left")
        .filter(F.col("component").isNotNull() | (F.col("uses") > 1))
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    min_exprs = [F.min(name).alias(name) for name in ("component_id", "keeper")]
    representatives = members.groupBy("component").agg(
        F.count("*").alias("uses"), *min_exprs
    )
    component_key = {"component": F.col("component")}
    labeled = salted_join(
        members, stashed(representatives), component_key, F.col("fingerprint")
    )
    return stashed(labeled.drop("component"))


def _cells(fingerprints: DataFrame, max_distance: int, cell_size: int) -> DataFrame:
    """Bucket distinct fingerprints into bounded ``members`` lists so each close pair shares one."""
    # A cell with only ``max_distance`` free bits cannot be split any further.
    cell_size = max(cell_size, 2**max_distance)
    cell_key = {"mask": F.col("mask"), "bits": F.col("bits")}
    to_split = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    finalized = []
    while True:
        members = _split_cells(to_split, max_distance + 1)
        members = stashed(members.distinct() if finalized else members)
        sizes = members.groupBy(*cell_key).agg(
            F.count("*").alias("uses"), F.lit(True).alias("is_full")
        )
        oversized = stashed(sizes.filter(F.col("uses") > cell_size))
        if oversized.isEmpty():
            break
        flagged = lookup_join(members, oversized, cell_key, F.col("fingerprint"))
        finalized.append(flagged.filter(F.col("is_full").isNull()))
        to_split = flagged.filter("is_full")
    grouped = union_all([*finalized, members]).groupBy(*cell_key)
    cells = grouped.agg(F.collect_list("fingerprint").alias("members"))
    return cells.select("members").filter(F.size("members") > 1)


def _split_cells(members: DataFrame, num_bands: int) -> DataFrame:
    """Split the bits outside ``mask`` into bands and assign each member to one subcell per band.

    Fingerprints that differ in fewer than ``num_bands`` bits must match on at least one band.
    """
    free_bits = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda bit: F.getbit("mask", bit) == 0
    )
    masks = F.expr(f"""transform(sequence(0, {num_bands - 1}), part -> aggregate(
            filter(free, (bit, place) -> place % {num_bands} = part),
            mask, (fixed, bit) -> fixed | shiftleft(1L, bit)))""")
    subcells = members.withColumn("free", free_bits).select(
        "fingerprint", F.explode(masks).alias("mask")
    )
    return subcells.withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _links(cells: DataFrame, max_distance: int) -> DataFrame:
    """Return edges spanning each cell's components: at most one per member, not one per pair."""

    def build_edges(batches: Batches) -> Iterator[Columns]:
        for members in (batch["members"] for batch in batches):
            sizes = members.value_lengths().to_numpy()
            for chunk in slice_by_size(sizes, _ROWS_PER_TABLE):
                fingerprints = members[chunk].flatten().to_numpy()
                cell_ids = np.repeat(np.arange(len(sizes[chunk])), sizes[chunk])
                roots = np.arange(len(fingerprints))
                for left, right in find_close_pairs(
                    fingerprints.view(np.uint64), cell_ids, max_distance
                ):
                    _union_sets(roots, left, right)
                non_roots = np.flatnonzero(fingerprints != fingerprints[roots])
                yield {
                    "source": fingerprints[non_roots],
                    "target": fingerprints[roots[non_roots]],
                }

    return map_batches(cells, build_edges, "source long, target long")


def find_close_pairs(
    fingerprints: np.ndarray, cell_ids: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for all same-cell fingerprints within ``max_distance`` bits.

    Rows are sorted by distance to the first pivot, so each is compared only with a window of
    subsequent rows.
    """
    pivot_dists = np.bitwise_count(fingerprints[:, None] ^ PIVOTS).astype(np.int8)
    sort_keys = cell_ids * (65 + max_distance) + pivot_dists[:, 0]
    order = np.argsort(sort_keys)
    fingerprints = fingerprints[order]
    pivot_dists = pivot_dists[order]
    sort_keys = sort_keys[order]
    window_ends = np.searchsorted(sort_keys, sort_keys + max_distance, "right")
    rows, offset = np.arange(len(fingerprints)), 1
    while len(rows := rows[rows + offset < window_ends[rows]]):
        candidates = rows[
            np.abs(pivot_dists[rows] - pivot_dists[rows + offset]).max(axis=1)
            <= max_distance
        ]
        distances = np.bitwise_count(
            fingerprints[candidates] ^ fingerprints[candidates + offset]
        )
        verified = candidates[distances <= max_distance]
        yield order[verified], order[verified + offset]
        offset += 1


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's sets in place (union-find), pointing every member at its set's minimum."""
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
