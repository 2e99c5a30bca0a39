"""Mix sources to target weights by weighted fair queueing, using only DataFrame operations.

Each source is a queue of its documents in shuffled order, repeated for several epochs. A copy's
virtual finish time is its source's cumulative word count, including that copy, divided by the
source's weight (Demers et al., 1989). When copies are sorted by finish time, every prefix holds the
sources in proportion to their weights, so the mix is the longest prefix that fits the budget.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.llm.shuffles import document_key, lookup_join, with_prefix_sums
from postsieve.llm.tasks import temp_column_name
from postsieve.scratch import stashed

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

type Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. Planning shuffles only ids and sizes; ``corpus`` joins the texts back in."""

    _docs: DataFrame
    _queues: DataFrame
    _schedule: DataFrame

    def summary(self) -> DataFrame:
        """Return each input row's ``doc_id, source, size``, its source's ``source_size`` and
        ``target``, and the number of ``copies`` and words ``taken``."""
        copy_counts = self._schedule.groupBy("row").agg(F.count("*").alias("copies"))
        return self._queues.join(copy_counts, "row", "left").select(
            *("doc_id", "source", "size", "source_size", "target"),
            F.zeroifnull("copies").alias("copies"),
            (F.zeroifnull("copies") * F.col("size")).alias("taken"),
        )

    def corpus(self) -> DataFrame:
        """Return each selected copy's input row, with zero-based ``epoch`` and ``mix_position``.

        Rows with the same id, text and source are interchangeable. The two added columns overwrite
        existing columns of the same name.
        """
        keys = {**document_key(), "source_key": _source_key()}
        temp_names = {name: temp_column_name(name) for name in keys}
        copy_col = temp_column_name("copies")
        keyed_docs = self._docs.withColumns(
            {temp_names[name]: key for name, key in keys.items()}
        )
        keyed_schedule = self._schedule.withColumn("source_key", _source_key()).select(
            *(F.col(name).alias(temp_names[name]) for name in keys),
            F.struct("epoch", "mix_position").alias(copy_col),
        )
        join_keys = list(temp_names.values())
        joined = keyed_docs.dropDuplicates(join_keys).join(keyed_schedule, join_keys)
        added_cols = {name: F.col(copy_col)[name] for name in ("epoch", "mix_position")}
        return joined.withColumns(added_cols).drop(copy_col, *join_keys)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of whole documents with at most ``budget_share`` of the total words in ``docs``.

    ``weights`` is either a mapping from ``source`` to weight, where omitted sources get nothing, or
    a sequence assigned cyclically to the sources in code-point order. The budget is allocated by
    weight. Each target is capped at ``max_epochs`` times its source's word count, and any shortfall
    is redistributed among the other sources. Each source ends within one document of its target.

    Null is a separate source and sorts last. Null texts and texts without words have size 0 and are
    never selected. Duplicate rows count as separate documents. Ties in finish time are broken by
    source order. The result depends on ``seed`` and the rows, not on their order or partitioning.
    Texts are never truncated. Empty input gives an empty mix; other columns do not affect the plan.
    """
    doc_sizes = stashed(
        docs.select("doc_id", F.col("source").cast("string"), "text")
        .withColumns(document_key())
        .withColumn(
            "size",
            F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast("long"),
        )
        .withColumn("row", F.monotonically_increasing_id())
        .drop("text")
    )
    sources, budget = _compute_source_targets(
        doc_sizes, weights, budget_share, max_epochs
    )
    random_order = [F.xxhash64(*document_key(), F.lit(seed)), *document_key(), "row"]
    sort_keys = [F.asc_nulls_last("source"), *random_order]
    with_offsets = with_prefix_sums(doc_sizes, sort_keys, {"start": F.col("size")})
    queues = stashed(
        lookup_join(with_offsets, sources, {"source_key": _source_key()}, F.col("row"))
    )

    source_offset = (
        F.col("epoch") * F.col("source_size") + F.col("start") - F.col("source_start")
    )
    copies = (
        queues.filter(F.col("size") > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .filter(source_offset < F.col("target"))
        .withColumn("finish", (source_offset + F.col("size")) / F.col("weight"))
        .select("row", *document_key(), "source", "size", "epoch", "start", "finish")
    )
    increments = {"mix_position": F.lit(1), "words_before": F.col("size")}
    schedule = with_prefix_sums(copies, ["finish", "start", "epoch"], increments)
    return MixPlan(
        docs, queues, schedule.filter(F.col("words_before") + F.col("size") <= budget)
    )


def _source_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return F.array(F.col("source").cast("string"))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, budget_share: float, max_epochs: int
) -> tuple[DataFrame, float]:
    """Return each source's size, weight and target, along with the total budget in words."""
    aggregates = F.sum("size").alias("source_size"), F.count("*").alias("uses")
    totals = doc_sizes.groupBy("source").agg(*aggregates)
    increments = {"place": F.lit(1), "source_start": F.col("source_size")}
    ranked = with_prefix_sums(totals, [F.asc_nulls_last("source")], increments)
    weighted = ranked.withColumns(
        {"weight": _source_weight(weights), "source_key": _source_key()}
    )
    sources = stashed(weighted.drop("source", "place"))
    budget = budget_share * (sources.select(F.sum("source_size")).first()[0] or 0)
    capacity = max_epochs * F.col("source_size")
    fill_level = _words_per_weight(
        sources.filter(F.col("weight") > 0), capacity, budget
    )
    return (
        sources.withColumn("target", F.least(capacity, fill_level * F.col("weight"))),
        budget,
    )


def _source_weight(weights: Weights) -> Column:
    values = weights.values() if isinstance(weights, Mapping) else weights
    if not values or min(values) < 0:
        raise ValueError("weights must be given, and none may be negative")
    weight_array = F.array(*(F.lit(float(value)) for value in values))
    if not isinstance(weights, Mapping):
        return F.get(weight_array, (F.col("place") % len(weights)).cast("int"))
    source_keys = F.array(*(F.array(F.lit(name).cast("string")) for name in weights))
    return F.zeroifnull(
        F.try_element_at(F.map_from_arrays(source_keys, weight_array), _source_key())
    )


def _words_per_weight(sources: DataFrame, capacity: Column, budget: float) -> float:
    """Find the words per unit of weight by water-filling the budget across unsaturated sources."""
    fill_level = 0.0
    while True:
        is_saturated = capacity <= fill_level * F.col("weight")
        aggregates = F.sum(F.when(is_saturated, capacity)), F.sum(
            F.when(~is_saturated, F.col("weight"))
        )
        saturated_words, remaining_weight = sources.select(*aggregates).first()
        if (
            not remaining_weight
            or (next_level := (budget - (saturated_words or 0)) / remaining_weight)
            <= fill_level
        ):
            return fill_level
        fill_level = next_level
