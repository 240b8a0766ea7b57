"""Mix sources to target weights on a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are reshuffled for every epoch and concatenated. That stream is split into
blocks with a fixed word count, up to the source's target. Slot i of the schedule is assigned to the
source whose cumulative weight interval contains the ith van der Corput point, and a source's nth
slot holds its nth block. Any contiguous range of slots thus approximates the target proportions.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.operators.joins import (
    broadcast_limit,
    join_lookup,
    estimate_size_bytes,
    salted_join,
)
from zoneflow.operators.ordering import number_rows
from zoneflow.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_TEXTS_PER_SALT = 20_000
_WORDS_PER_PARTITION = 50_000_000
_SOURCES_PER_RANGE = 16_384

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class Mix:
    """A data mixing plan. Planning is deterministic, counts words once and shuffles no text.

    A null source is treated as a separate source. Null or empty texts have size 0 and are never
    selected. Rows with the same ``doc_id`` (including null), source and text form one *item* and
    are selected together. Empty input produces an empty mix.

    ``targets`` has one row per source. ``pieces`` is the schedule: each row places ``n_words``
    words of ``item``, starting at ``first_word``, at ``position`` in block ``slot`` for ``epoch``.
    """

    items: DataFrame
    targets: DataFrame
    pieces: DataFrame

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: Weights,
        volume: float = 1.0,
        max_epochs: float = 1,
        block_words: int = 2048,
        seed: int = 0,
    ) -> "Mix":
        """Allocate ``volume`` times the total word count across the sources of ``docs`` by weight.

        ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence
        assigned round-robin to the sources in code point order, nulls last. Each target is capped
        at ``max_epochs`` times the source's size, and the excess is redistributed by weight. Each
        source meets its target to the nearest word.

        Long texts are counted in full. Only ``doc_id``, ``source`` and ``text`` are read, so other
        columns may have any name.
        """
        if block_words < 1 or volume < 0 or max_epochs <= 0:
            raise ValueError(
                "block_words and max_epochs must be positive, and volume not negative"
            )
        items = materialize(
            docs.groupBy(_item_struct()).agg(F.count("*").alias("copies"))
        )
        items = items.withColumns(
            {"words": F.expr("copies * item.size"), "origin": _null_safe_source_key()}
        )
        source_sizes = items.groupBy("origin").agg(F.sum("words").alias("source_size"))
        targets = materialize(
            _allocate_source_targets(
                _with_source_weights(source_sizes, weights),
                volume,
                max_epochs,
                block_words,
            )
        )

        blocks = _build_blocks(items, targets, math.ceil(max_epochs), block_words, seed)
        pieces = blocks.join(_assign_slots(targets), ["source_no", "block"])
        columns = ["slot", "position", "item", "epoch", "first_word", "n_words"]
        return cls(items, targets, pieces.select(*columns))

    def usage(self) -> DataFrame:
        """Return ``(doc_id, source, size, source_size, target, taken)`` for each input row."""
        item_usage = self.pieces.groupBy("item").agg(F.sum("n_words").alias("taken"))
        items = join_lookup(self.items, self.targets, ["origin"]).join(
            item_usage, "item", "left"
        )
        rows = items.withColumn("copy", F.expr("explode(sequence(0, copies - 1))"))
        taken_per_copy = F.expr("(nvl(taken, 0) + copy) div copies").alias("taken")
        return rows.select("item.*", "source_size", "target", taken_per_copy).drop(
            "digest"
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the selected rows unchanged, once per epoch that selects them, ordered by slot.

        Texts are never truncated: the one that crosses a source's target is included if at least
        half of it is selected. Duplicates of a row are spread over the slot range they occupy.
        Slots are equally sized, so equal slot ranges give balanced partitions without reading text
        to sample range bounds. Texts are shuffled once if the measured size of the placement table
        allows a broadcast join, and twice otherwise.
        """
        totals = self.targets.selectExpr("nvl(sum(n_blocks), 0)", "nvl(sum(quota), 0)")
        n_slots, n_words = totals.first()
        shuffle_partitions = int(
            docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_partitions = max(shuffle_partitions, n_words // _WORDS_PER_PARTITION)
        partition_id = F.expr(
            f"int(least(slot * {n_partitions} div {max(n_slots, 1)}, {n_partitions - 1}))"
        )

        join_key = F.struct("doc_id", "source", _text_digest()).alias("key")
        keyed_docs = docs.select(
            join_key, F.struct("*").alias("row"), F.spark_partition_id().alias("split")
        )
        placements = self._places()
        if estimate_size_bytes(
            placements.select("key.*", "*").drop("key")
        ) <= broadcast_limit(docs):
            scheduled_docs = keyed_docs.join(F.broadcast(placements), "key")
        else:
            scheduled_docs = salted_join(
                keyed_docs, placements, ["key"], rows_per_salt=_TEXTS_PER_SALT
            )
        return (
            scheduled_docs.withColumn(
                "slot", F.expr("slot + pmod(xxhash64(split), n_slots)")
            )
            .repartitionById(n_partitions, partition_id)
            .sortWithinPartitions("slot", "position")
            .select("row.*")
        )

    def _places(self) -> DataFrame:
        """Return the start and the slot span of duplicates, per item ``key`` and epoch."""
        item_epochs = self.pieces.groupBy("item", "epoch").agg(
            F.min("slot").alias("slot"),
            F.min_by("position", "slot").alias("position"),
            F.max("slot").alias("last_slot"),
            F.sum("n_words").alias("taken"),
        )
        item_epochs = item_epochs.join(self.items, "item").filter("2 * taken >= words")
        n_slots = F.expr("IF(copies > 1, last_slot - slot + 1, 1)").alias("n_slots")
        join_key = F.col("item").dropFields("size").alias("key")
        return materialize(item_epochs.select(join_key, "slot", "position", n_slots))


def _item_struct() -> Column:
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast("long")
    return F.struct("doc_id", "source", _text_digest(), word_count.alias("size")).alias(
        "item"
    )


def _text_digest() -> Column:
    """Hash the text, to distinguish texts with the same id and to join without recounting words."""
    return F.xxhash64("text").alias("digest")


def _null_safe_source_key() -> Column:
    """Wrap the source in a struct so that null sources match in equi-joins."""
    return F.struct(F.col("item.source").alias("source"))


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    """Add a zero-based ``source_no`` and a ``weight``, without a single-partition sort."""
    source = F.col("origin.source")
    if isinstance(weights, Mapping):
        values = list(weights.values())
        weight_cases = [
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        weight = F.coalesce(*weight_cases, F.lit(0.0))
    else:
        values = [float(value) for value in weights]
        weight = F.lit(values)[F.col("source_no") % len(values)]
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and no negative one")
    numbered = number_rows(sources, [source.asc_nulls_last()], "source_no")
    return numbered.withColumn("source_no", F.col("source_no") - 1).withColumn(
        "weight", weight
    )


def _allocate_source_targets(
    sources: DataFrame, volume: float, max_epochs: float, block_words: int
) -> DataFrame:
    """Allocate targets by water-filling: equal words per unit weight, up to each source's cap."""
    cap = F.col("source_size") * float(max_epochs)
    uncapped_target = F.col("weight") * _solve_water_level(sources, volume, max_epochs)
    return (
        sources.withColumn("target", F.least(cap, uncapped_target))
        .withColumn("quota", F.least(F.round("target"), F.floor(cap)).cast("long"))
        .withColumn("n_blocks", F.ceil(F.col("quota") / block_words))
    )


def _solve_water_level(sources: DataFrame, volume: float, max_epochs: float) -> float:
    """Find the words per unit weight, redistributing the budget until no new source hits its cap.

    This is Newton's method on a concave function, so it converges exactly, from below, in a few
    iterations. Each iteration collects at most two rows of integer sums per distinct weight, so
    the result does not depend on partitioning.
    """
    level = 0.0
    while True:
        is_capped = F.col("source_size") * float(max_epochs) <= F.col("weight") * level
        groups = sources.groupBy("weight", is_capped.alias("is_full"))
        groups = groups.agg(
            F.count("*").alias("n"), F.sum("source_size").alias("words")
        ).collect()
        uncapped_weight = math.fsum(
            group.weight * group.n for group in groups if not group.is_full
        )
        total_budget = volume * sum(group.words for group in groups)
        remaining_budget = total_budget - max_epochs * sum(
            group.words for group in groups if group.is_full
        )
        if not uncapped_weight or remaining_budget / uncapped_weight <= level:
            return level
        level = remaining_budget / uncapped_weight


def _build_blocks(
    items: DataFrame, targets: DataFrame, n_epochs: int, block_words: int, seed: int
) -> DataFrame:
    """Split items into the segments that make up each source's zero-based ``block`` sequence."""
    item_epochs = join_lookup(items.filter("words > 0"), targets, ["origin"])
    item_epochs = item_epochs.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(n_epochs - 1)))
    )
    item_epochs = item_epochs.filter("epoch * source_size < quota")
    item_epochs = item_epochs.withColumn(
        "draw", F.xxhash64(F.lit(seed), "epoch", "item")
    )
    range_bucket = F.shiftright("draw", 64 - _range_bucket_bits(items.count()))
    partition_cols = ["source_no", "epoch"]
    order_cols = ["draw", "item"]
    with_offsets = _with_prefix_sum(
        item_epochs, partition_cols, range_bucket, order_cols, F.col("words")
    )

    start = F.col("start")
    end = F.col("end")
    block_start = F.col("block") * block_words
    spanned_blocks = F.expr(
        f"sequence(start div {block_words}, (end - 1) div {block_words})"
    )
    return (
        with_offsets.withColumn("start", F.expr("epoch * source_size + before"))
        .withColumn("end", F.expr("least(start + words, quota)"))
        .filter(start < end)
        .withColumn("block", F.explode(spanned_blocks))
        .withColumns(
            {
                "position": F.greatest(start - block_start, F.lit(0)),
                "first_word": F.greatest(block_start - start, F.lit(0)),
                "n_words": F.least(end, block_start + block_words)
                - F.greatest(start, block_start),
            }
        )
    )


def _assign_slots(targets: DataFrame) -> DataFrame:
    """Return ``(slot, source_no, block)``, where ``block`` is the slot's rank within its source.

    The first 2^m van der Corput points are the multiples of 2^-m in bit-reversed order. Generating
    at least as many points as there are blocks therefore gives every source enough slots.
    """
    n_blocks = targets.agg(F.sum("n_blocks")).first()[0] or 1
    n_bits = n_blocks.bit_length()
    bucket_shift = max(0, n_bits - _range_bucket_bits(n_blocks))
    slot = F.col("slot")
    point = sum(
        F.shiftleft(F.shiftright(slot, i).bitwiseAND(1), n_bits - 1 - i)
        for i in range(n_bits)
    )
    points = (
        targets.sparkSession.range(1 << n_bits).toDF("slot").withColumn("point", point)
    )

    range_bucket = F.expr(f"source_no div {_SOURCES_PER_RANGE}")
    active_sources = targets.filter("n_blocks > 0").select("source_no", "n_blocks")
    source_ranges = materialize(
        _with_prefix_sum(
            active_sources, [], range_bucket, ["source_no"], F.col("n_blocks")
        ).selectExpr(
            "source_no",
            f"CAST(before AS DECIMAL(19)) * {1 << n_bits} div {n_blocks} AS low",
            f"CAST(before + n_blocks AS DECIMAL(19)) * {1 << n_bits} div {n_blocks} - 1 AS high",
        )
    )
    # Bucket the points and ranges to turn the range join into an equi-join.
    buckets = F.explode(
        F.sequence(
            F.shiftright("low", bucket_shift), F.shiftright("high", bucket_shift)
        )
    )
    assigned_slots = join_lookup(
        points.withColumn("cell", F.shiftright("point", bucket_shift)),
        source_ranges.withColumn("cell", buckets),
        ["cell"],
        condition=F.expr("point BETWEEN low AND high"),
    ).select("slot", "source_no")
    ranked = _with_prefix_sum(
        assigned_slots,
        ["source_no"],
        F.shiftright(slot, bucket_shift),
        ["slot"],
        F.lit(1),
    )
    return ranked.select("slot", "source_no", F.col("before").alias("block"))


def _range_bucket_bits(n_rows: int) -> int:
    """Return the bits for about sqrt(rows) buckets, which keeps both prefix sum levels small."""
    return max(8, n_rows.bit_length() // 2)


def _with_prefix_sum(
    df: DataFrame,
    keys: list[str],
    range_bucket: Column,
    order: list[str],
    value: Column,
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value`` per key.

    ``range_bucket`` must be non-decreasing in ``order``. Rows are summed within buckets and only
    the bucket totals use a window over the whole key, so no task has to hold all rows of a key.
    """
    df = df.withColumn("stretch", range_bucket)
    bucket_keys = [*keys, "stretch"]
    bucket_totals = df.groupBy(*bucket_keys).agg(F.sum(value).alias("total"))
    bucket_offset = F.sum("total").over(
        Window.partitionBy(*keys).orderBy("stretch")
    ) - F.col("total")
    bucket_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = df.join(
        bucket_totals.select(*bucket_keys, bucket_offset.alias("before")), bucket_keys
    )
    return with_offsets.withColumn(
        "before", F.col("before") + F.sum(value).over(bucket_window) - value
    )
