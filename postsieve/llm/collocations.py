"""Mine collocations: phrases whose words co-occur far more often than expected by chance.

Every phrase in the corpus is fingerprinted with a polynomial rolling hash of its words (Karp and
Rabin, 1987). The counting shuffle carries only fingerprints, counts and pointers to occurrences,
not phrase text. Only frequent fingerprints have their pointers resolved back to text. Those phrases
are then re-aggregated by their exact words, so hash collisions do not affect the result.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.llm.arrays import Texts, Words, offsets, splitmix64, expand_run_lengths
from postsieve.llm.shuffles import (
    materialize_in_stages,
    lookup_join,
    with_row_ids,
    salted_join,
)
from postsieve.llm.sieve import find_heavy_hitter_positions, pass_count, records
from postsieve.llm.tasks import Batches, Columns, map_batches, encode_utf8
from postsieve.operators.frames import top_per_group, union_all
from postsieve.scratch import stashed
from postsieve.session import SHUFFLE_PARTITIONS, overridden

UNKNOWN_LANGUAGE = "und"
# Phrases never cross a break. Blanks separate the words within a phrase.
BREAKS, BLANKS = b".,;:!?\n\v\f\r", b" \t"

_BREAK_PATTERN = re.compile(b"[" + re.escape(BREAKS) + b"]")
_BLOCK_BYTES = 2 << 20
_HASH_BASE = 0x9E3779B97F4A7C15
# Extra fingerprint bits beyond those needed to enumerate all phrases in the corpus.
_SPARE_BITS = 10
# Minimum number of counting passes, split by phrase length to reduce peak shuffle size.
_DEFAULT_PASSES = 2
_PHRASE_BATCH_SIZE = 1 << 18
_SALT_BUCKETS_PER_PARTITION = 4
_RANKING_SALT_BUCKETS = 64
_PHRASE_COUNT_SCHEMA = "lang string, phrase binary, count long"


def mine_collocations(
    docs_df: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    subsumption_percent: int = 100,
    top_k: int = 2_000,
) -> DataFrame:
    """Return the ``top_k`` phrases per language as ``lang, rank, phrase, count`` and ``score``.

    Candidates are the phrases from ``count_phrases`` with at least two words. Each two-way split of
    a candidate scores ``1000 * count * lang_words / (left_count * right_count)``, computed exactly
    and rounded down. The lowest-scoring split is used (the first on a tie), and ``left_count``,
    ``right_count`` and ``lang_words`` are also returned. A candidate is dropped if a single longer
    candidate accounts for at least ``subsumption_percent`` of its occurrences. Phrases are ranked
    by score, then count, then byte order.

    Edge cases are handled as in ``count_phrases``. A language with no candidates produces no rows.
    """

    def rank_phrases() -> DataFrame:
        scored_df = score_phrases(
            count_phrases(docs_df, min_count, max_words), subsumption_percent
        )
        order = [F.desc("score"), F.desc("count"), "phrase"]
        salted_df = scored_df.withColumn(
            "lane", F.spark_partition_id() % _RANKING_SALT_BUCKETS
        )
        partial_top_df = top_per_group(salted_df, ["lang", "lane"], order, top_k)
        return top_per_group(partial_top_df, ["lang"], order, top_k).select(
            *("lang", F.col("place").cast("long").alias("rank"), "phrase", "count"),
            *("left_count", "right_count", "lang_words", "score"),
        )

    # For ranks up to this threshold, Spark applies the limit in each task before the shuffle.
    with overridden(
        docs_df.sparkSession,
        {"spark.sql.optimizer.windowGroupLimitThreshold": str(top_k)},
    ):
        return materialize_in_stages(docs_df.sparkSession, rank_phrases)


def count_phrases(
    docs_df: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    fingerprint_bits: int | None = None,
) -> DataFrame:
    """Return ``lang, phrase, count, lang_words`` for phrases seen at least ``min_count`` times.

    A phrase is one to ``max_words`` consecutive words of ``text`` with no ``BREAKS`` between them,
    ASCII-lowercased and joined by single spaces. Occurrences may overlap. ``lang_words`` is the
    total word count for the language. A null ``lang`` is treated as ``und``.

    Null and empty texts have no words, long texts are not truncated, and rows are not deduplicated.
    Other columns are ignored, and empty input gives empty output. Lowering ``fingerprint_bits``
    trades less shuffle data for more verification without changing the result; the default scales
    with corpus size.
    """

    def compute_counts() -> DataFrame:
        blocks_df = _blocks(docs_df)
        totals_df = stashed(
            blocks_df.groupBy("lang").agg(F.sum("n_words").alias("lang_words"))
        )
        total_words, max_block_words = blocks_df.select(
            F.sum("n_words"), F.max("n_words")
        ).first()
        max_phrases = (total_words or 0) * max_words
        num_passes = min(pass_count(max_phrases, _DEFAULT_PASSES), max_words)
        bits = min(fingerprint_bits or max_phrases.bit_length() + _SPARE_BITS, 64)
        # A pointer is a mixed-radix encoding of the block id, start word and phrase length.
        block_stride = (max_block_words or 1) * max_words
        first_pointer = (F.col("block") * block_stride).alias("first_pointer")
        source_df = blocks_df.select(
            "text", F.xxhash64("lang").alias("salt"), first_pointer
        )

        def find_frequent(lengths: Sequence[int]) -> DataFrame:
            fingerprint_fn = partial(_fingerprint_phrases, lengths, max_words, bits)
            return stashed(
                find_heavy_hitter_positions(
                    source_df,
                    fingerprint_fn,
                    min_count,
                    max_phrases // num_passes,
                    block_stride,
                )
            )

        lengths_by_pass = (
            range(1 + i, max_words + 1, num_passes) for i in range(num_passes)
        )
        candidates_df = blocks_df.join(
            union_all(map(find_frequent, lengths_by_pass)), "block"
        )
        num_partitions = int(docs_df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
        num_buckets = max(
            _SALT_BUCKETS_PER_PARTITION * num_partitions,
            max_phrases // min_count // _PHRASE_BATCH_SIZE,
        )
        counts_df = _count_exact_phrases(
            candidates_df, max_words, min_count, num_buckets
        )
        lookup_df = totals_df.withColumn("uses", F.col("lang_words"))
        return lookup_join(
            counts_df, lookup_df, {"lang": F.col("lang")}, F.col("phrase")
        )

    return materialize_in_stages(docs_df.sparkSession, compute_counts)


def score_phrases(phrases_df: DataFrame, subsumption_percent: int = 100) -> DataFrame:
    """Score multi-word phrases by their lowest-scoring split; drop any subsumed by a longer one."""
    words = F.split("phrase", " ")
    join_keys = ["lang", "phrase"]
    splits_df = phrases_df.filter(F.size(words) > 1).select(
        "*", F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("cut")
    )
    sides = (F.slice(words, 1, "cut"), F.slice(words, F.col("cut") + 1, F.size(words)))
    parts = F.array(*(F.array_join(side, " ") for side in sides))
    parts_df = splits_df.select("*", F.posexplode(parts).alias("side", "part"))
    # Checking one-word extensions is enough: any longer superphrase contains one, and that
    # extension is at least as frequent.
    usage_df = parts_df.groupBy("lang", F.col("part").alias("phrase")).agg(
        F.count("*").alias("uses"), F.max("count").alias("longer_count")
    )
    part_stats_df = stashed(
        usage_df.join(
            phrases_df.select(*join_keys, F.col("count").alias("part_count")), join_keys
        )
    )
    part_keys = {"lang": F.col("lang"), "phrase": F.col("part")}
    part_counts_df = salted_join(
        parts_df, part_stats_df.drop("longer_count"), part_keys, F.col("phrase")
    )
    left, right = (
        F.max(F.when(F.col("side") == side, F.col("part_count"))) for side in (0, 1)
    )
    split_counts_df = part_counts_df.groupBy(*phrases_df.columns, "cut").agg(
        left.alias("left_count"), right.alias("right_count")
    )
    weakest_split = F.min(
        F.struct(_score().alias("score"), "cut", "left_count", "right_count")
    )
    candidates_df = split_counts_df.groupBy(phrases_df.columns).agg(
        weakest_split.alias("weakest")
    )
    subsumed_df = part_stats_df.filter(
        100 * F.col("longer_count") >= subsumption_percent * F.col("part_count")
    )
    return candidates_df.join(subsumed_df, join_keys, "anti").select(
        *phrases_df.columns, "weakest.*"
    )


def rolling_hashes(
    word_hashes: np.ndarray, lengths: Sequence[int]
) -> Iterator[np.ndarray]:
    """For each length, yield the polynomial hashes (mod 2**64) of all n-grams of that length."""
    powers = np.cumprod(np.full(len(word_hashes), _HASH_BASE, np.uint64))
    inverses = np.cumprod(
        np.full(len(word_hashes), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.concatenate(
        (np.zeros(1, np.uint64), np.cumsum(word_hashes * powers))
    )
    for length in lengths:
        window_sums = prefix_sums[length:] - prefix_sums[:-length]
        yield window_sums * inverses[: len(window_sums)]


def _blocks(docs_df: DataFrame) -> DataFrame:
    """Pack the corpus into numbered, single-language blocks of ``text``, split only at breaks."""

    def pack_blocks(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            by_lang = pa.table(batch).group_by("lang", use_threads=False)
            for lang, texts in zip(
                *by_lang.aggregate([("text", "list")]).to_pydict().values()
            ):
                blocks = list(_split_into_blocks(b"\n".join(texts).lower()))
                word_counts = _words(pa.array(blocks, pa.binary())).counts
                yield {
                    "lang": [lang] * len(blocks),
                    "text": blocks,
                    "n_words": word_counts,
                }

    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts_df = docs_df.select(lang.alias("lang"), encode_utf8("text").alias("text"))
    return with_row_ids(
        map_batches(texts_df, pack_blocks, "lang string, text binary, n_words long"),
        "block",
    )


def _split_into_blocks(text: bytes) -> Iterator[bytes]:
    start = 0
    while start < len(text):
        next_break = _BREAK_PATTERN.search(text, start + _BLOCK_BYTES)
        end = next_break.end() if next_break else len(text)
        yield text[start:end]
        start = end


def _words(texts: pa.Array) -> Words:
    return Texts.of(texts).words(BREAKS + BLANKS)


def _iter_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _fingerprint_phrases(
    lengths: Sequence[int], max_words: int, bits: int, batches: Batches
) -> Iterator[np.ndarray]:
    """Yield records of fingerprint, pointer and count for the distinct phrases in each block."""
    for block in _iter_blocks(batches):
        words = _words(block["text"])
        word_ids, vocabulary = words.encode()
        breaks = np.flatnonzero(Texts.of(block["text"]).among(BREAKS))
        segment_ids = np.searchsorted(breaks, words.starts)
        salt = block["salt"].to_numpy().view(np.uint64)
        hashes = splitmix64(_words(vocabulary).hashes() + salt)[word_ids]
        for length, fingerprints in zip(lengths, rolling_hashes(hashes, lengths)):
            starts = np.flatnonzero(
                segment_ids[: len(fingerprints)] == segment_ids[length - 1 :]
            )
            keys = splitmix64(fingerprints[starts]) >> 64 - bits << 64 - bits
            order = np.argsort(keys)
            keys, starts = keys[order], starts[order]
            run_starts = _find_phrase_run_starts(keys, starts, word_ids, length)
            pointers = (
                block["first_pointer"][0].as_py()
                + starts[run_starts] * max_words
                + length
                - 1
            )
            yield records(
                keys[run_starts], pointers, np.diff(run_starts, append=len(keys))
            )


def _find_phrase_run_starts(
    keys: np.ndarray, starts: np.ndarray, word_ids: np.ndarray, length: int
) -> np.ndarray:
    """Return the start of each run of identical phrases, comparing both sorted keys and words."""
    duplicates = np.flatnonzero(keys[1:] == keys[:-1]) + 1
    for i in range(length):
        duplicates = duplicates[
            word_ids[starts[duplicates] + i] == word_ids[starts[duplicates - 1] + i]
        ]
    return np.delete(np.arange(len(keys)), duplicates)


def _count_exact_phrases(
    candidates_df: DataFrame, max_words: int, min_count: int, num_buckets: int
) -> DataFrame:
    """Resolve pointers to text and return the exact ``lang, phrase, count`` of frequent phrases.

    A common phrase has a pointer in every block, so each task pre-aggregates its own blocks. The
    partial counts are then hashed by phrase into ``num_buckets`` buckets and shuffled as one list
    per bucket.
    """

    def pre_aggregate(batches: Batches) -> Iterator[Columns]:
        for counts in _sum_phrase_counts(
            (_extract_phrases(block, max_words) for block in _iter_blocks(batches)),
            carry=False,
        ):
            phrases = Texts.of(counts["phrase"].combine_chunks()).words(separators=b"")
            buckets = (phrases.hashes() % np.uint64(num_buckets)).view(np.int64)
            bucket_ids, sizes = np.unique(buckets, return_counts=True)
            sums = counts.take(np.argsort(buckets)).to_struct_array().combine_chunks()
            yield {
                "lane": bucket_ids,
                "sums": pa.ListArray.from_arrays(offsets(sizes), sums),
            }

    def merge_counts(batches: Batches) -> Iterator[Columns]:
        rows = (row for batch in batches for row in zip(batch["lane"], batch["sums"]))
        for _, bucket_rows in groupby(rows, lambda row: row[0]):
            tables = (
                pa.Table.from_struct_array(sums.values) for _, sums in bucket_rows
            )
            (totals,) = _sum_phrase_counts(tables, carry=True)
            frequent = totals.filter(pc.field("count") >= min_count)
            yield {
                name: frequent[name].combine_chunks() for name in frequent.column_names
            }

    partials_df = map_batches(
        candidates_df,
        pre_aggregate,
        f"lane long, sums array<struct<{_PHRASE_COUNT_SCHEMA}>>",
    )
    counts_df = map_batches(
        partials_df.repartition("lane").sortWithinPartitions("lane"),
        merge_counts,
        _PHRASE_COUNT_SCHEMA,
    )
    return counts_df.withColumn("phrase", F.col("phrase").cast("string"))


def _extract_phrases(block: pa.RecordBatch, max_words: int) -> pa.Table:
    word_ids, vocabulary = _words(block["text"]).encode()
    starts, extra_words = np.divmod(block["places"].flatten().to_numpy(), max_words)
    phrase_ids, word_offsets = expand_run_lengths(extra_words + 1)
    words = vocabulary.cast(pa.binary()).take(
        word_ids[starts[phrase_ids] + word_offsets]
    )
    phrases = pc.binary_join(
        pa.ListArray.from_arrays(offsets(extra_words + 1), words), b" "
    )
    lang = pa.repeat(block["lang"][0], len(phrases))
    return pa.table(
        {"lang": lang, "phrase": phrases, "count": block["weights"].flatten()}
    )


def _sum_phrase_counts(tables: Iterable[pa.Table], carry: bool) -> Iterator[pa.Table]:
    """Sum counts by phrase in bounded batches or, with ``carry``, across all input tables."""

    def aggregate(buffer: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(buffer).group_by(
            ["lang", "phrase"], use_threads=False
        )
        return groups.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )

    buffer, new_rows = [], 0
    for table in tables:
        buffer.append(table)
        new_rows += len(table)
        if new_rows >= _PHRASE_BATCH_SIZE:
            buffer, new_rows = [aggregate(buffer)], 0
            if not carry:
                yield buffer.pop()
    if buffer:
        yield aggregate(buffer)


def _score() -> Column:
    """Compute a split's score, using decimals because the products can overflow 64 bits."""
    numerator = F.col("count").cast("decimal(38,0)") * F.col("lang_words") * 1_000
    denominator = F.col("left_count").cast("decimal(38,0)") * F.col("right_count")
    return F.call_function("div", numerator, denominator)
