"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its documents in shuffled order, repeated up to ``max_epochs`` times. Each
queued copy has a virtual finish time: the source's cumulative word count divided by its target.
Sorting all copies by that time interleaves the sources, so the target proportions hold throughout
the mix. The mix is truncated at the word budget.

Documents are never split. Those that would finish beyond the target are queued shortest first, so
that a long document can't block its queue and leave the source under its target.

Only ids and sizes are sorted; texts are shuffled once, in :func:`apply_mix`. All running totals are
range-partitioned, so a source of any size is spread over many tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    sequence,
    size,
    try_divide,
    when,
    xxhash64,
)

from deskmetrics.llm.prefix_sums import with_prefix_sums
from deskmetrics.llm.tables import pack_rows, read_table, unpack_rows
from deskmetrics.llm.text import tokenize
from deskmetrics.operators.joins import join_null_safe, lookup_null_safe
from deskmetrics.sources.sinks import materialize, collect_aggregates

MAX_EPOCHS = 3
_DOCUMENT_KEYS = ("doc_id", "source")


@dataclass(frozen=True)
class MixPlan:
    """The document metadata and sampling schedule for a mix.

    ``documents`` has ``doc_id``, ``source``, ``size``, ``source_size`` and the source's ``target``.
    ``schedule`` has one row per sampled copy: ``doc_id``, ``source``, ``size``, a zero-based
    ``epoch``, and ``mix_offset``, the number of words before it in the mix.
    """

    documents: DataFrame
    schedule: DataFrame


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order, null last."""
    sources = materialize(docs.select("source").distinct())
    ranked = with_prefix_sums(sources, [asc_nulls_last("source")], rank=lit(1))
    weight = get(
        lit([float(value) for value in cycle]), (col("rank") % len(cycle)).cast("int")
    )
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> MixPlan:
    """Sample and order whole documents, allocating ``budget`` words across sources by weight.

    ``docs`` has ``doc_id``, ``source`` and ``text``; other columns are ignored. ``weights`` has one
    ``weight`` per ``source``. The budget defaults to the size of the corpus and is never exceeded.
    Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed
    to the other sources.

    Null is a valid source and a valid id. Rows with the same id and source count as one document,
    and their sizes are summed. Null and blank texts have size 0 and are never sampled, nor are
    sources without a positive weight. Ties are broken by source, so the mix is deterministic for a
    given seed. Empty input produces an empty mix.
    """
    sizes = materialize(
        docs.groupBy(*_DOCUMENT_KEYS).agg(F.sum(size(tokenize("text"))).alias("size"))
    )
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        join_null_safe(
            sources, weights.select("source", "weight"), ["source"], "left"
        ).withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
    )
    totals = collect_aggregates(
        sources, size=F.sum("source_size"), weight=F.sum("weight")
    )
    budget = (totals["size"] or 0) if budget is None else budget
    targets = _allocate_source_targets(
        sources, budget, totals["weight"] or 0.0, max_epochs
    )
    documents = lookup_null_safe(sizes, targets, ["source"])

    copies = _schedule_epochs(documents.filter("size > 0 AND target > 0"), seed)
    schedule = with_prefix_sums(copies, ["finish", "source_start"], mix_offset="size")
    schedule = schedule.filter(col("mix_offset") + col("size") <= budget)
    return MixPlan(
        documents.drop("source_start"), schedule.drop("source_start", "finish")
    )


def _schedule_epochs(documents: DataFrame, seed: int) -> DataFrame:
    """Return one row per document and required ``epoch``, with its virtual ``finish`` time."""

    def finish_time(epoch: Column, start: Column) -> Column:
        cumulative_words = (
            epoch * col("source_size") + start - col("source_start") + col("size")
        )
        return (cumulative_words / col("target")).alias("finish")

    epoch = col("epoch")
    last_epoch = expr("int(ceil(target / source_size)) - 1")
    random_order = ["source_start", xxhash64(lit(seed), "doc_id"), "doc_id"]
    queued = materialize(with_prefix_sums(documents, random_order, start="size"))
    size_if_over_target = when(
        finish_time(last_epoch, col("start")) > 1, col("size")
    ).otherwise(0)
    last_epoch_order = ["source_start", size_if_over_target, "start"]
    queued = materialize(with_prefix_sums(queued, last_epoch_order, last_start="size"))

    start = when(epoch == last_epoch, col("last_start")).otherwise(col("start"))
    copies = queued.withColumn("epoch", explode(sequence(lit(0), last_epoch)))
    return copies.select(
        *_DOCUMENT_KEYS, "size", "epoch", "source_start", finish_time(epoch, start)
    )


def _allocate_source_targets(
    sources: DataFrame, budget: int, total_weight: float, max_epochs: int
) -> DataFrame:
    """Add ``target`` and ``source_start``, the total size of the sources that are exhausted earlier.

    For each source, assume that all earlier sources are exhausted and that the rest split the
    remaining budget by weight. The actual words per unit of weight is the maximum over these cases.
    """
    order = [try_divide("source_size", "weight").asc_nulls_last(), "source"]
    ranked = materialize(
        with_prefix_sums(
            sources, order, source_start="source_size", weight_before="weight"
        )
    )
    remaining_words = budget - max_epochs * col("source_start")
    remaining_weight = greatest(total_weight - col("weight_before"), "weight")
    share = collect_aggregates(
        ranked.filter("weight > 0"), share=F.max(remaining_words / remaining_weight)
    )["share"]
    target = least(max_epochs * col("source_size"), (share or 0.0) * col("weight"))
    return ranked.select(
        "source", "source_size", "source_start", target.alias("target")
    )


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the rows of ``docs`` once per sampled copy, in mix order.

    Adds ``epoch`` and ``mix_offset``, replacing any existing columns with those names.
    """
    sampled = join_null_safe(
        pack_rows(docs, *_DOCUMENT_KEYS),
        materialize(plan.schedule),
        _DOCUMENT_KEYS,
        "inner",
    )
    copies = unpack_rows(sampled, epoch=col("epoch"), mix_offset=col("mix_offset"))
    return copies.orderBy("mix_offset")


def count_sampled_words(plan: MixPlan) -> DataFrame:
    """Return every document with the number of words sampled from it, including repeats."""
    sampled_counts = plan.schedule.groupBy(*_DOCUMENT_KEYS).agg(
        F.sum("size").alias("taken"), F.min("mix_offset").alias("first_offset")
    )
    return join_null_safe(
        plan.documents, sampled_counts, _DOCUMENT_KEYS, "left"
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        coalesce("taken", lit(0)).alias("taken"),
        "source",
        "first_offset",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to its original size, with source weights cycling through 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    return count_sampled_words(plan_mix(docs, assign_cyclic_weights(docs)))
