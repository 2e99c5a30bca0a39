"""Exact self-join of texts on the Jaccard similarity of their shingle sets.

The sizes of two similar sets bound the number of shingles in which they can differ. Shingles are
hash-partitioned into segments, identically for all sets in a size band. Probing the index with a
segment finds the sets that match it exactly; a second step also probes its one-deletion
neighbourhood to find the sets that differ by one shingle. Each step that misses a set proves one
more difference, so a set needs only one step more than its maximum allowed differences, and the
cheapest steps are chosen (Deng et al., "An Efficient Partition Based Method for Exact Set
Similarity Joins", 2015). On dense posting lists, sketches prune most pairs. All remaining
candidates are verified against their texts.

A pair is searched for in its smaller set's band, so a set is a *member* of up to two bands.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsieve.llm.segments import (
    SizeBand,
    distinct_shingles,
    compute_signatures,
    size_bands,
    sketches,
)
from postsieve.llm.shuffles import (
    partition_salt,
    materialize_in_stages,
    lookup_join,
    with_row_ids,
    salted_join,
)
from postsieve.llm.sieve import find_heavy_hitters, pass_count, records
from postsieve.llm.tasks import (
    Batches,
    Columns,
    iter_text_chunks,
    encode_utf8,
    with_computed_columns,
)
from postsieve.operators.frames import top_per_group, union_all
from postsieve.operators.graphs import connected_components
from postsieve.scratch import materialize_and_clean_up, stashed

# Minimum number of passes for indexing the bands, to limit the shuffle data held at once.
_DEFAULT_PASSES = 3
# One-deletion variants have weight 1, so a signature reaches the heavy-hitter threshold whenever a
# whole segment shares it with any other record.
_WHOLE_SEGMENT_WEIGHT = 64
_HOT_LIST_THRESHOLD = 6
_PIVOTS_PER_SET = 3
_POSTINGS_PER_SALT_BUCKET = 50
_RANK_SHIFT = 56


def find_similar_groups(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Add each ``text``'s distinct shingle count ``n_shingles`` and its group's ``component_id``.

    Texts are split on ASCII whitespace, with A to Z lowercased; a text with fewer than
    ``shingle_words`` words is a single shingle. Texts are linked if their Jaccard similarity is at
    least ``min_percent``. A group is a connected component, identified by its smallest ``doc_id``,
    which is null only if all its ids are null. Texts that are already connected are not compared,
    so a large group of near-duplicates costs only a few comparisons per text.

    Null texts and texts without words have no shingles and keep their own id. Every row is
    returned, duplicate rows get identical results, and rows that share an id are each compared on
    their own full text. Empty input gives empty output, and the added columns overwrite existing
    columns of the same name.
    """

    def build_groups() -> DataFrame:
        join = SegmentJoin.of(docs, shingle_words, min_percent)
        postings = materialize_and_clean_up(join.postings)
        seed_components = materialize_and_clean_up(
            lambda: connected_components(join.verified(_pair_with_pivots(postings)))
        )
        links = materialize_and_clean_up(
            lambda: join.verified(
                join.candidates(_rank_by_component_size(postings, seed_components))
            )
        )
        seed_links = seed_components.toDF("source", "target")
        return _assign_component_ids(
            join.sets,
            connected_components(seed_links.union(links.select(seed_links.columns))),
        )

    groups = materialize_in_stages(docs.sparkSession, build_groups)
    joined = salted_join(docs, groups, {"digest": _digest()}, partition_salt())
    component_id = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(
        F.col("component_id")
    )
    return joined.withColumn("component_id", component_id)


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return ``doc_id, other_id, n_shared, n_union`` for each link between two distinct texts.

    See ``find_similar_groups`` for the link definition and edge cases. Exact duplicates are
    represented by their smallest id (the ``class_id`` of ``count_links``), and the smaller id of a
    pair comes first. The number of links is quadratic in the size of a near-duplicate group, so
    prefer ``find_similar_groups`` unless the individual links are needed.
    """

    def build_pairs() -> DataFrame:
        links = SegmentJoin.of(docs, shingle_words, min_percent).links()
        ids = F.array_sort(F.array("source_id", "target_id"))
        return links.select(
            ids[0].alias("doc_id"), ids[1].alias("other_id"), "n_shared", "n_union"
        )

    return materialize_in_stages(docs.sparkSession, build_pairs)


def count_links(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Add ``n_shingles``, the ``class_id`` shared by a text's exact duplicates, and ``n_links``.

    ``class_id`` is the smallest id among the duplicates and represents them in
    ``find_similar_pairs``. ``n_links`` counts every other linked row, including exact duplicates
    and duplicate rows, although those pairs are never generated. Edge cases are handled as in
    ``find_similar_groups``; texts without words have no links.
    """

    def build_link_counts() -> DataFrame:
        join = SegmentJoin.of(docs, shingle_words, min_percent)
        links = stashed(join.links().select("source", "target"))
        edges = links.union(links.select("target", "source")).toDF("set", "other")
        degrees = edges.groupBy("set").agg(F.count("*").alias("uses"))
        weights = stashed(degrees.join(join.sets.select("set", "copies"), "set"))
        weighted_edges = lookup_join(
            edges, weights, {"set": F.col("other")}, F.col("set"), "inner"
        )
        neighbour_counts = weighted_edges.groupBy("set").agg(
            F.sum("copies").alias("others")
        )
        return join.sets.join(neighbour_counts, "set", "left").selectExpr(
            *("digest", "size AS n_shingles", "doc_id AS class_id", "copies AS uses"),
            "if(size = 0, 0, copies - 1 + zeroifnull(others)) AS n_links",
        )

    link_counts = materialize_in_stages(docs.sparkSession, build_link_counts)
    joined = salted_join(docs, link_counts, {"digest": _digest()}, partition_salt())
    return joined.withColumn("class_id", F.expr("if(n_shingles = 0, doc_id, class_id)"))


@dataclass(frozen=True)
class SegmentJoin:
    """The join's stages. ``sets`` has one numbered row per distinct text, with its size and id."""

    sets: DataFrame
    width: int
    min_percent: int

    @classmethod
    def of(cls, docs: DataFrame, width: int, min_percent: int) -> "SegmentJoin":
        if width < 1 or not 0 < min_percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity lies from 1 to 100 percent"
            )

        def compute_set_stats(texts: pa.Array) -> Columns:
            text_indices, shingles = distinct_shingles(texts, width)
            sizes = np.bincount(text_indices, minlength=len(texts))
            band_indices = np.searchsorted(bands.most, sizes)
            word_counts = bands.sketch_words[
                [band_indices, (band_indices - 1).clip(min=0)]
            ]
            band_sketches = (
                sketches(text_indices, shingles, counts) for counts in word_counts
            )
            return dict(
                zip(("size", "sketch", "lower_sketch"), (sizes, *band_sketches))
            )

        bands = SizeBand(*np.array(size_bands(min_percent)).T)
        distinct_texts = docs.groupBy(_digest().alias("digest")).agg(
            F.first(encode_utf8("text")).alias("text"),
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
        )
        schema = "size long, sketch array<long>, lower_sketch array<long>"
        return cls(
            with_row_ids(
                with_computed_columns(distinct_texts, compute_set_stats, schema), "set"
            ),
            width,
            min_percent,
        )

    def links(self) -> DataFrame:
        """Return every similar pair of sets, with the same schema as ``verified``."""
        ranked_postings = materialize_and_clean_up(self.postings).withColumn(
            "rank", F.col("set")
        )
        return self.verified(self.candidates(ranked_postings))

    def postings(self) -> DataFrame:
        """Build the inverted index: a row for each ``signature`` a member shares with another.

        Members that can skip all of their probe steps are dropped, as no set is similar to them.
        """
        total_shingles, max_size = self.sets.select(
            F.sum("size"), F.max("size")
        ).first()
        members = self._members()
        per_member = 2 * size_bands(self.min_percent, max_size or 0)[-1].segments
        expected_records = 2 * (total_shingles or 0)
        num_passes = pass_count(expected_records, _DEFAULT_PASSES)

        def find_shared_signatures(pass_index: int) -> DataFrame:
            pass_members = members.filter(F.col("band") % num_passes == pass_index)
            source = pass_members.select("text", "member", "band", "segments")
            emit_records = partial(_emit_signature_records, self.width, per_member)
            return stashed(
                find_heavy_hitters(
                    source,
                    emit_records,
                    _WHOLE_SEGMENT_WEIGHT + 1,
                    expected_records // num_passes,
                )
            )

        shared_signatures = union_all(
            map(find_shared_signatures, range(num_passes))
        ).selectExpr(
            "key AS signature",
            f"pointer div {per_member} AS member",
            f"pointer % {per_member} div 2 AS segment",
            "pointer % 2 = 1 AS is_whole",
        )
        member_window = Window.partitionBy("member")
        member_attrs = members.select(
            "member", "set", "size", "spare_steps", "sketch_words"
        )
        with_counts = shared_signatures.join(member_attrs, "member").withColumns(
            {
                "shared": F.count_if("is_whole").over(member_window),
                "entries": F.count("*").over(member_window),
            }
        )
        return with_counts.filter("entries + shared > spare_steps").drop("entries")

    def candidates(self, postings: DataFrame) -> DataFrame:
        """Generate candidate pairs, covering every similar pair whose sets differ in ``rank``."""
        postings_with_stats = _with_posting_list_stats(postings)
        probes, index = self._with_sketches(
            stashed(_allocate_probes(postings_with_stats)), postings_with_stats
        )
        num_salt_buckets = F.ceil(F.col("listed") / _POSTINGS_PER_SALT_BUCKET)
        payload_cols = ("set", "size", "rank", "sketch")
        probes = probes.select(
            *("signature", F.col("seeks_whole").alias("is_whole")),
            F.explode(F.sequence(F.lit(0), num_salt_buckets - 1)).alias("lane"),
            F.struct(*payload_cols).alias("probe"),
        )
        salt = F.pmod(F.xxhash64("set"), num_salt_buckets).alias("lane")
        index = index.select("signature", "is_whole", salt, *payload_cols)
        bit_diffs = (
            "zip_with(sketch, probe.sketch, (one, other) -> bit_count(one ^ other))"
        )
        min_differences = f"greatest(abs(size - probe.size), aggregate({bit_diffs}, 0, (sum, n) -> sum + n))"
        matches = probes.join(index, ["signature", "is_whole", "lane"])
        pairs = matches.filter(
            f"rank > probe.rank AND {min_differences} <= {self._allowed('probe.size')}"
        )
        return pairs.selectExpr("probe.set AS source", "set AS target").distinct()

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Keep the similar ``source, target`` pairs, adding document ids and shingle counts."""
        width, pairs = self.width, stashed(candidates)

        def compute_union_sizes(sources: pa.Array, targets: pa.Array) -> Columns:
            text_to_pair = np.tile(np.arange(len(sources)), 2)
            pair_indices, _ = distinct_shingles(
                pa.concat_arrays([sources, targets]), width, text_to_pair
            )
            return {"n_union": np.bincount(pair_indices, minlength=len(sources))}

        endpoints = pairs.select(F.explode(F.array("source", "target")).alias("set"))
        pair_counts = stashed(endpoints.groupBy("set").count())
        texts = stashed(
            lookup_join(self.sets, pair_counts, {"set": F.col("set")}, how="inner")
        )
        for side, other_side in (("source", "target"), ("target", "source")):
            side_texts = texts.select("set", "count", "doc_id", "size", "text")
            side_texts = side_texts.toDF(
                "set", "uses", f"{side}_id", f"{side}_size", f"{side}_text"
            )
            pairs = salted_join(
                pairs, side_texts, {"set": F.col(side)}, F.col(other_side), "inner"
            )
        with_union_size = with_computed_columns(
            pairs,
            compute_union_sizes,
            "n_union long",
            "source_text",
            F.col("target_text"),
        )
        with_counts = with_union_size.withColumn(
            "n_shared", F.expr("source_size + target_size - n_union")
        )
        similar_pairs = with_counts.filter(
            100 * F.col("n_shared") >= self.min_percent * F.col("n_union")
        )
        return similar_pairs.select(
            "source", "target", "source_id", "target_id", "n_shared", "n_union"
        )

    def _with_sketches(
        self, probes: DataFrame, index: DataFrame
    ) -> Iterator[DataFrame]:
        """Add a ``sketch`` on posting lists where it is smaller than the pairs each row yields."""
        list_stats = probes.groupBy(
            "signature", F.col("listed").alias("uses"), "sketch_words"
        ).count()
        dense_lists = list_stats.filter("least(count, uses) > sketch_words")
        dense_lists = stashed(
            dense_lists.selectExpr("signature", "uses", "true AS is_dense")
        )
        member_sketches = self._members().selectExpr(
            "member", "if(size > most, lower_sketch, sketch) sketch"
        )
        for df in (probes, index):
            flagged = lookup_join(
                df, dense_lists, {"signature": F.col("signature")}, F.col("set")
            )
            with_sketch = flagged.filter("is_dense").join(member_sketches, "member")
            yield union_all([with_sketch, flagged.filter("is_dense IS NULL")])

    def _allowed(self, other_size: str) -> str:
        """Return SQL for the maximum symmetric difference from a similar set of ``other_size``."""
        return f"(size + {other_size}) * {100 - self.min_percent} div {100 + self.min_percent}"

    def _members(self) -> DataFrame:
        """Assign each set to every band that could hold the smaller set of one of its pairs."""
        percent = self.min_percent
        band_structs = ", ".join(
            f"struct({', '.join(f'{value}L AS {name}' for name, value in band._asdict().items())})"
            for band in size_bands(percent)
        )
        band_predicate = f"size >= it.least AND {percent} * size <= 100 * it.most"
        max_differences = self._allowed(
            f"if(size <= most, 100 * size div {percent}, most)"
        )
        members = self.sets.selectExpr(
            "*", f"inline(filter(array({band_structs}), it -> {band_predicate}))"
        )
        return members.selectExpr(
            "*",
            "2 * set + band % 2 AS member",
            f"2 * segments - 1 - {max_differences} AS spare_steps",
        )


def _digest() -> Column:
    return F.unhex(F.sha2(encode_utf8("text"), 256))


def _emit_signature_records(
    width: int, per_member: int, batches: Batches
) -> Iterator[np.ndarray]:
    """Yield a record per signature, whose pointer encodes the member, segment and ``is_whole``."""
    for batch in batches:
        for chunk in (
            batch[chunk_slice] for chunk_slice in iter_text_chunks(batch["text"])
        ):
            base_pointers = chunk["member"].to_numpy() * per_member
            layout = (chunk[name].to_numpy() for name in ("band", "segments"))
            whole_segments, deletion_variants = compute_signatures(
                *distinct_shingles(chunk["text"], width), *layout
            )
            for signatures, is_whole, weight in (
                (whole_segments, 1, _WHOLE_SEGMENT_WEIGHT),
                (deletion_variants, 0, 1),
            ):
                yield records(
                    signatures.hashes,
                    base_pointers[signatures.owners]
                    + 2 * signatures.segments
                    + is_whole,
                    weight,
                )


def _pair_with_pivots(postings: DataFrame) -> DataFrame:
    """Pair each set with a few pivots that are likely to connect the sets on hot posting lists.

    A list's pivot is the set with the most shared segments, which is typical of the original
    behind many near-duplicates.
    """
    whole_postings = postings.filter("is_whole")
    pivot = F.max(F.struct("shared", "set"))["set"].alias("target")
    list_stats = whole_postings.groupBy("signature").agg(
        F.count("*").alias("uses"), pivot
    )
    hot_lists = stashed(list_stats.filter(F.col("uses") >= _HOT_LIST_THRESHOLD))
    with_pivot = lookup_join(
        whole_postings,
        hot_lists,
        {"signature": F.col("signature")},
        F.col("set"),
        "inner",
    )
    match_counts = (
        with_pivot.filter("set != target")
        .groupBy(F.col("set").alias("source"), "target")
        .count()
    )
    top_pivots = top_per_group(
        match_counts, ["source"], [F.desc("count"), "target"], _PIVOTS_PER_SET
    )
    return top_pivots.select("source", "target")


def _rank_by_component_size(postings: DataFrame, components: DataFrame) -> DataFrame:
    """Add a ``rank`` that is shared within a connected component and grows with its size.

    Only the lower-ranked side of a pair probes, so a list's largest component issues no probes.
    """
    magnitude = F.shiftleft(F.floor(F.log2(F.count("*"))), _RANK_SHIFT)
    ranks = components.groupBy("component").agg(
        F.count("*").alias("uses"), (magnitude + F.col("component")).alias("rank")
    )
    node_ranks = salted_join(
        components, stashed(ranks), {"component": F.col("component")}, F.col("node")
    )
    ranked_postings = lookup_join(
        postings, stashed(node_ranks.select("node", "rank")), {"node": F.col("set")}
    )
    return ranked_postings.withColumn("rank", F.coalesce("rank", "set"))


def _with_posting_list_stats(postings: DataFrame) -> DataFrame:
    """Keep postings whose list can still yield a pair, adding the list's sizes and top ranks."""
    rank, is_whole = F.col("rank"), F.col("is_whole")
    list_stats = postings.groupBy("signature").agg(
        *(F.count("*").alias(name) for name in ("uses", "listed")),
        F.count_if(is_whole).alias("listed_whole"),
        F.max(F.when(is_whole, rank)).alias("top_whole"),
        F.max(F.when(~is_whole, rank)).alias("top_short"),
        (F.bool_or(is_whole) & (F.min(rank) < F.max(rank))).alias("is_open"),
    )
    # Keep long lists even if they cannot yield a pair, so that the join salts these skewed keys.
    stats_lookup = stashed(
        list_stats.filter(
            F.col("is_open") | (F.col("uses") > _POSTINGS_PER_SALT_BUCKET)
        )
    )
    joined = salted_join(
        postings, stats_lookup, {"signature": F.col("signature")}, F.col("set"), "inner"
    )
    return stashed(joined.filter("is_open"))


def _allocate_probes(postings: DataFrame) -> DataFrame:
    """Return the probes left after each member skips its ``spare_steps`` most expensive steps.

    Step 1 matches a whole segment against other whole segments. Step 2 matches it against
    one-deletion variants, and its own variants against whole segments; its cost includes step 1's.
    """
    probe_types = F.when(F.col("is_whole"), F.array(F.lit(True), F.lit(False)))
    probes = postings.withColumn(
        "seeks_whole", F.explode(probe_types.otherwise(F.array(F.lit(True))))
    )
    with_cost = probes.selectExpr(
        "*",
        "if(is_whole AND seeks_whole, 1, 2) AS step",
        """CASE WHEN seeks_whole AND top_whole > rank THEN listed_whole
            WHEN NOT seeks_whole AND top_short > rank THEN listed - listed_whole
            ELSE 0 END AS cost""",
    )
    cumulative_cost = F.sum("cost").over(
        Window.partitionBy("member", "segment").orderBy("step")
    )
    cost_window = Window.partitionBy("member").orderBy(
        F.desc("total"), "segment", F.desc("step")
    )
    steps = (
        with_cost.repartition("member")
        .withColumn("total", cumulative_cost)
        .filter("total > 0")
    )
    ranked_steps = steps.withColumn("place", F.dense_rank().over(cost_window))
    return ranked_steps.filter("place > spare_steps AND cost > 0")


def _assign_component_ids(sets: DataFrame, components: DataFrame) -> DataFrame:
    """Map each text digest to its shingle count and the smallest ``doc_id`` in its component."""
    with_component = sets.drop("text").join(
        components, F.col("set") == F.col("node"), "left"
    )
    with_component = stashed(
        with_component.withColumn("component", F.coalesce("component", "set"))
    )
    min_ids = with_component.filter("node IS NOT NULL").groupBy("component")
    min_ids = stashed(
        min_ids.agg(F.count("*").alias("uses"), F.min("doc_id").alias("first_id"))
    )
    return salted_join(
        with_component, min_ids, {"component": F.col("component")}, F.col("set")
    ).selectExpr(
        "digest",
        "size AS n_shingles",
        "coalesce(first_id, doc_id) AS component_id",
        "copies AS uses",
    )
