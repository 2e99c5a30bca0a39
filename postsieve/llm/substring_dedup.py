"""Exact substring deduplication: remove long word sequences that occur earlier in the corpus.

Reference text is split into bounded-size shards, and a suffix automaton is built for each shard.
Documents are streamed through the automata to compute matching statistics, and every maximal match
at least one window long is removed.

Probing every shard with all text would be quadratic in corpus size, so candidates are prefiltered
by hash. Text whose anchors occur only once is neither a probe nor a reference, and the rest probes
only shards that may contain one of its windows. A hash match alone never causes a removal.
"""

import pickle
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.llm.arrays import (
    Texts,
    ngram_hashes,
    merge_ranges_by_text,
    merge_ranges,
    spans_to_ranges,
    ranges_to_spans,
)
from postsieve.llm.shuffles import (
    document_key,
    partition_salt,
    materialize_in_stages,
    salt_bucket_count,
    lookup_join,
    salted_join,
    with_prefix_sums,
)
from postsieve.llm.spans import SPANS_TYPE, replace_spans
from postsieve.llm.suffix_automaton import SuffixAutomaton
from postsieve.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_records,
    temp_column_name,
    iter_text_chunks,
    encode_utf8,
    with_computed_columns,
)
from postsieve.scratch import stashed

_ANCHOR_WORDS = 8
_WINDOWS_PER_PASSAGE = 500
_MAX_BROADCAST_SHARDS = 64
_MIN_PROBES_PER_SALT_BUCKET = 2_000
_POSITION_COLUMNS = ("doc_order", "text_hash", "first_word")
_MATCH_SCHEMA = "doc_order long, text_hash long, start int, end int"


def remove_repeated_spans(
    docs: DataFrame,
    window: int = 20,
    shard_words: int = 50_000,
    broadcast_bytes: int = 8 << 20,
) -> DataFrame:
    """Mark for removal every ``window``-word sequence in ``text`` that has an earlier occurrence.

    Words are split on ASCII whitespace and compared without normalization. An occurrence is earlier
    if it has a smaller ``doc_id`` or starts earlier in the same text, based on the original input.
    Adds ``n_words``, ``n_removed``, ``removal_spans`` (in code points) and ``kept_text`` (the text
    with those spans removed).

    Null and short texts are unchanged. Rows with the same id and text count as one document and get
    identical results; different texts with the same id are ordered by text hash. Long texts are not
    truncated, empty input yields empty output, and added columns overwrite those of the same name.

    Automata for the most frequently probed shards are broadcast, up to a compressed size of
    ``broadcast_bytes``. Text for the other shards is shuffled to tasks that build the automata
    locally. Both strategies produce the same result.
    """
    keyed = docs.select("doc_id", "text").withColumns(document_key())
    ranges_col = temp_column_name("ranges")

    def find_duplicate_ranges() -> DataFrame:
        passages = _find_candidate_passages(
            keyed.withColumn("text", encode_utf8("text")), window
        )
        matches = _probe_shards(
            *_build_shards(passages, window, shard_words), window, broadcast_bytes
        )
        return _distinct_ranges(matches, list(document_key()), ranges_col)

    duplicate_ranges = materialize_in_stages(docs.sparkSession, find_duplicate_ranges)
    schema = f"n_words long, n_removed long, removal_spans {SPANS_TYPE}"
    with_ranges = lookup_join(docs, duplicate_ranges, document_key(), partition_salt())
    with_spans = with_computed_columns(
        with_ranges, _merge_and_measure_ranges, schema, "text", F.col(ranges_col)
    ).drop(ranges_col)
    return replace_spans(with_spans, "removal_spans", "kept_text")


def _distinct_ranges(df: DataFrame, key_cols: list[str], output_col: str) -> DataFrame:
    """Collect the distinct ``start, end`` ranges of each document.

    Ranges repeat once per copy of the document, which gives its row count (``uses``).
    """
    ranges = F.collect_set(F.struct("start", "end"))
    row_count = F.floor(F.count("*") / F.size(ranges))
    return df.groupBy(*key_cols).agg(ranges.alias(output_col), row_count.alias("uses"))


def _find_candidate_passages(docs: DataFrame, window: int) -> DataFrame:
    """Return bounded-length passages covering every window whose anchor occurs more than once."""

    def extract_anchors(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                yield _compute_anchors(batch[chunk], window)

    def merge_windows(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            merged = ranges_to_spans(
                *merge_ranges_by_text(*spans_to_ranges(batch["windows"])), len(batch)
            )
            yield {"doc": batch["doc"], "windows": merged, "uses": batch["uses"]}

    def extract_passages(rows: Iterator[dict]) -> Iterator[tuple]:
        for row in rows:
            words = row["text"].split()
            for start, end in (span.values() for span in row["windows"]):
                for offset in range(start, min(end, len(words)), _WINDOWS_PER_PASSAGE):
                    passage = words[
                        offset : min(offset + _WINDOWS_PER_PASSAGE, end) + window - 1
                    ]
                    yield row["doc_order"], row["text_hash"], offset, len(
                        passage
                    ), b" ".join(passage)

    doc_hash = F.xxhash64(*document_key())
    texts = docs.select(doc_hash.alias("doc"), "text")
    anchors = map_batches(texts, extract_anchors, "anchor long, doc long, run long")
    start = F.shiftright("run", 16).cast("int")
    count = (F.col("run") % (1 << 16)).cast("int")
    repeated = _filter_repeated_keys(anchors, "anchor", spread=F.col("doc"))
    repeated = repeated.withColumns({"start": start, "end": start + count})
    runs = _distinct_ranges(repeated, ["doc"], "windows")
    candidate_windows = stashed(
        map_batches(runs, merge_windows, f"doc long, windows {SPANS_TYPE}, uses long")
    )
    candidate_docs = lookup_join(
        docs, candidate_windows, {"doc": doc_hash}, partition_salt(), "inner"
    ).drop("doc_id")
    schema = (
        "doc_order long, text_hash long, first_word int, n_words int, passage binary"
    )
    digest = F.unhex(F.sha2("passage", 256))
    return stashed(
        map_records(candidate_docs, extract_passages, schema).withColumn(
            "digest", digest
        )
    )


def _compute_anchors(docs: pa.RecordBatch, window: int) -> Columns:
    """Compute each window's anchor: its minimum-hash n-gram (Schleimer et al., "Winnowing", 2003).

    Identical windows have the same anchor, and adjacent windows usually share one. Each ``run`` of
    windows sharing an anchor is bit-packed as its start offset and length.
    """
    words = Texts.of(docs["text"]).words()
    ngram_size = min(_ANCHOR_WORDS, window)
    hashes = ngram_hashes(words.hashes(), ngram_size)
    starts = words.windows(window)
    rolling_min = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, window - ngram_size + 1 - covered):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        covered = covered + step
    anchor_indices = (rolling_min[starts] & 0xFFFFFFFF).view(np.int64)
    run_starts = np.flatnonzero(np.diff(anchor_indices, prepend=-1))
    doc_indices = words.owners[starts[run_starts]]
    return {
        "anchor": hashes[anchor_indices[run_starts]].view(np.int64),
        "doc": docs["doc"].take(doc_indices),
        "run": starts[run_starts] - words.bounds[doc_indices] << 16
        | np.diff(run_starts, append=len(starts)),
    }


def _filter_repeated_keys(
    df: DataFrame, key: str, *agg_exprs: Column, spread: Column
) -> DataFrame:
    """Return rows whose key occurs more than once, joined with the aggregates for that key."""
    key_counts = df.groupBy(key).agg(F.count("*").alias("uses"), *agg_exprs)
    return salted_join(
        df, stashed(key_counts.filter("uses > 1")), {key: F.col(key)}, spread, "inner"
    )


def _build_shards(
    passages: DataFrame, window: int, shard_words: int
) -> tuple[DataFrame, ...]:
    """Return the reference passages, probe passages and probe count for each shard.

    A passage's ``position`` is its word offset when distinct passages are concatenated in order of
    first occurrence. Later duplicates are shifted by one word so that they match their original.
    """
    location = F.struct(*_POSITION_COLUMNS)
    digest_key = {"digest": F.col("digest")}
    distinct = passages.groupBy("digest", "n_words").agg(
        F.min(location).alias("origin"), F.count("*").alias("uses")
    )
    offsets = with_prefix_sums(distinct, ["origin"], {"position": F.col("n_words")})
    offsets = stashed(offsets.drop("n_words"))
    texts = passages.select("digest", "passage").dropDuplicates(["digest"])
    originals = stashed(texts.join(offsets, "digest").select("position", "passage"))

    duplicated = offsets.filter("uses > 1").select(
        "position", F.col("position").alias("source")
    )
    sources = stashed(
        _find_source_passages(originals, window).union(duplicated).distinct()
    )
    shard = F.expr(f"source DIV {shard_words}").alias("shard")
    reference_shards = sources.select(
        F.col("source").alias("position"), shard
    ).distinct()
    routes = sources.groupBy("position").agg(F.collect_set(shard).alias("shards"))
    routes = stashed(offsets.join(routes, "position"))
    target_shard = F.explode("shards").alias("shard")
    probe_counts = (
        routes.select(target_shard, "uses")
        .groupBy("shard")
        .agg(F.sum("uses").alias("uses"))
    )
    position = F.col("position") + (location != F.col("origin")).cast("long")
    routed = salted_join(passages, routes, digest_key, location, "inner")
    probes = routed.select(
        *_POSITION_COLUMNS, position.alias("position"), "passage", target_shard
    )
    return (
        stashed(originals.join(reference_shards, "position")),
        probes,
        stashed(probe_counts),
    )


def _find_source_passages(originals: DataFrame, window: int) -> DataFrame:
    """Map each passage's ``position`` to the earliest passages that share its window hashes."""

    def compute_signatures(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["passage"]):
                words = Texts.of(batch["passage"][chunk]).words()
                starts = words.windows(window)
                yield {
                    "signature": ngram_hashes(words.hashes(), window)[starts].view(
                        np.int64
                    ),
                    "position": batch["position"][chunk].take(words.owners[starts]),
                }

    signatures = map_batches(
        originals, compute_signatures, "signature long, position long"
    )
    first_position = F.min("position").alias("source")
    repeated = _filter_repeated_keys(
        signatures, "signature", first_position, spread=F.col("position")
    )
    return repeated.select("position", "source")


def _probe_shards(
    references: DataFrame,
    probes: DataFrame,
    probe_counts: DataFrame,
    window: int,
    max_bytes: int,
) -> DataFrame:
    """Match probe passages against their shards and return the matching word ranges."""
    automata = _build_hot_shard_automata(references, probe_counts, max_bytes)
    broadcast = probes.sparkSession.sparkContext.broadcast(automata)
    is_broadcast = F.col("shard").isin(list(automata))

    def probe_broadcast_shards(rows: Iterator[dict]) -> Iterator[tuple]:
        for shard, group in groupby(rows, itemgetter("shard")):
            yield from _find_matching_ranges(
                pickle.loads(zlib.decompress(broadcast.value[shard])), group, window
            )

    def probe_shuffled_shards(rows: Iterator[dict]) -> Iterator[tuple]:
        for (_, _, is_probe), group in groupby(
            rows, itemgetter("shard", "lane", "is_reader")
        ):
            if not is_probe:
                automaton = _build_automaton(group)
            else:
                yield from _find_matching_ranges(automaton, group, window)

    local_probes = probes.filter(is_broadcast).sortWithinPartitions("shard")
    shuffled = _group_by_shard_and_salt(
        references, probes, probe_counts.filter(~is_broadcast)
    )
    matches = map_records(local_probes, probe_broadcast_shards, _MATCH_SCHEMA)
    return matches.union(map_records(shuffled, probe_shuffled_shards, _MATCH_SCHEMA))


def _build_hot_shard_automata(
    references: DataFrame, probe_counts: DataFrame, max_bytes: int
) -> dict[int, bytes]:
    """Return serialized automata for the most probed shards, up to ``max_bytes`` in total."""

    def build_automata(rows: Iterator[dict]) -> Iterator[tuple]:
        for shard, group in groupby(rows, itemgetter("shard")):
            yield shard, zlib.compress(pickle.dumps(_build_automaton(group)), 1)

    hot_shards = probe_counts.orderBy(F.desc("uses"), "shard").take(
        _MAX_BROADCAST_SHARDS
    )
    shards = [row.shard for row in hot_shards]
    repartitioned = references.filter(F.col("shard").isin(shards)).repartition(
        len(shards) + 1, "shard"
    )
    ordered = repartitioned.sortWithinPartitions("shard", "position")
    automata = stashed(
        map_records(ordered, build_automata, "shard long, automaton binary")
    )
    sizes = dict(automata.select("shard", F.length("automaton")).collect())
    cumulative_bytes = np.cumsum([sizes[shard] for shard in shards])
    selected_shards = shards[: np.searchsorted(cumulative_bytes, max_bytes, "right")]
    return dict(automata.filter(F.col("shard").isin(selected_shards)).collect())


def _group_by_shard_and_salt(
    references: DataFrame, probes: DataFrame, probe_counts: DataFrame
) -> DataFrame:
    """Salt each shard's probes evenly and replicate its references to the start of each bucket."""
    bucket_counts = probe_counts.withColumn(
        "lanes", salt_bucket_count(probe_counts, "uses", _MIN_PROBES_PER_SALT_BUCKET)
    )
    replicated = references.join(bucket_counts, "shard").withColumn(
        "is_reader", F.lit(False)
    )
    replicated = replicated.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    )
    salt = F.xxhash64(*_POSITION_COLUMNS, partition_salt())
    salted = lookup_join(
        probes, bucket_counts, {"shard": F.col("shard")}, salt, "inner"
    )
    salted = salted.withColumns(
        {"is_reader": F.lit(True), "lane": F.pmod(salt, "lanes")}
    )
    combined = replicated.unionByName(salted, allowMissingColumns=True).drop(
        "uses", "lanes"
    )
    sort_cols = ("shard", "lane", "is_reader", "position")
    return combined.repartition("shard", "lane").sortWithinPartitions(*sort_cols)


def _build_automaton(references: Iterable[dict]) -> SuffixAutomaton:
    return SuffixAutomaton(
        (row["position"], row["passage"].split()) for row in references
    )


def _find_matching_ranges(
    automaton: SuffixAutomaton, probes: Iterable[dict], window: int
) -> Iterator[tuple]:
    for row in probes:
        lengths = np.array(
            automaton.matching_statistics(row["passage"].split(), row["position"])
        )
        match_indices = np.flatnonzero(lengths >= window)
        ends = row["first_word"] + match_indices + 1
        for start, end in zip(*merge_ranges(ends - lengths[match_indices], ends)):
            yield row["doc_order"], row["text_hash"], start, end


def _merge_and_measure_ranges(column: pa.Array, ranges: pa.ListArray) -> Columns:
    """Merge each text's matched word ranges and return word counts and code point spans."""
    texts = Texts.of(column)
    words = texts.words()
    removed = merge_ranges_by_text(*spans_to_ranges(ranges))
    return {
        "n_words": words.counts,
        "n_removed": words.covered(*removed),
        "removal_spans": texts.spans(words, *removed),
    }
