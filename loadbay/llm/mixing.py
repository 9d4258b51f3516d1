"""Weighted source mixing using proportionate-fair (Pfair) scheduling (Baruah et al., 1996).

Each source's documents are shuffled and split into blocks. For a source with share ``w``, block ``j`` is released
at slot ``floor(j / w)`` and due before slot ``ceil((j + 1) / w)``. Each slot is assigned to the released block with
the earliest deadline. After any ``t`` slots, every source's block count therefore differs from ``w * t`` by
less than one.

With integer weights, the schedule repeats with a period equal to their sum. One period is precomputed from
the weights alone, and each document's slot is derived with arithmetic and a lookup join.
"""

import heapq
import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.errors import InvalidArgumentError
from loadbay.functions.names import column
from loadbay.llm.corpus import deduplicate_rows, pack_rows, row_digest, unpack_rows
from loadbay.llm.numbering import with_group_row_number
from loadbay.operators.joins import lookup
from loadbay.sources.tables import create_local_df

BLOCK_ROWS = 8
MAX_PERIOD = 1_000_000
SMALL_SOURCE_SHARE = 0.05

SourceWeights = Mapping[str | None, int]


def schedule_pfair_period(weights: Sequence[int]) -> list[tuple[int, int, int]]:
    """Return one period as (lane, turn, slot) tuples: the index into ``weights``, its block index and the slot.

    Deadline ties are broken by the lowest lane index.
    """
    period, turns = sum(weights), [0] * len(weights)
    pending_heap = [(0, lane) for lane in range(len(weights))]
    ready_heap = []
    schedule = []
    for slot in range(period):
        while pending_heap and pending_heap[0][0] <= slot:
            _, lane = heapq.heappop(pending_heap)
            heapq.heappush(
                ready_heap, (-(-(turns[lane] + 1) * period // weights[lane]), lane)
            )
        _, lane = heapq.heappop(ready_heap)
        schedule.append((lane, turns[lane], slot))
        turns[lane] += 1
        heapq.heappush(pending_heap, (turns[lane] * period // weights[lane], lane))
    return schedule


def _exclude_small_sources(counts: Mapping[str | None, int]) -> dict[str | None, int]:
    """Return document counts by source in ascending order, excluding small sources that would end the mix early.

    The reference is the source at which the cumulative count, smallest first, reaches ``SMALL_SOURCE_SHARE`` of the
    documents. Sources under half its size are excluded, so together they account for less than that share.
    """
    sorted_counts = sorted(
        counts.items(), key=lambda item: (item[1], item[0] is None, item[0])
    )
    sizes = [n for _, n in sorted_counts]
    threshold = SMALL_SOURCE_SHARE * sum(sizes)
    reference_size = next(
        (
            n
            for n, cumulative in zip(sizes, accumulate(sizes), strict=True)
            if cumulative >= threshold
        ),
        0,
    )
    return {name: n for name, n in sorted_counts if 2 * n >= reference_size}


def compute_temperature_weights(
    docs: DataFrame,
    exponent: float = 0.5,
    source_col: str = "source",
    min_share: float = 0.001,
    max_boost: float = 3,
    resolution: int = 10_000,
) -> dict[str | None, int]:
    """Compute source weights proportional to ``document count ** exponent``, scaled to integers by ``resolution``.

    Sources with less than ``min_share`` of the documents, and the null source, are pooled under None, so at most
    ``1 / min_share`` are named. Each source is capped at ``max_boost`` times its share of the documents.

    A mix ends when any source is exhausted, so a very small source or pool gets no weight of its own and is excluded
    when weighting the others. Its documents are assigned to the pool, whose weight is scaled up proportionally.
    If the pool was empty or too small, the smallest remaining source is merged into it first.
    """
    n_docs = docs.count()
    counts_df = docs.groupBy(column(source_col).cast("string").alias("source")).count()
    named_sources_df = counts_df.filter(
        F.col("source").isNotNull() & (F.col("count") >= min_share * n_docs)
    )
    counts: dict[str | None, int] = dict(named_sources_df.collect())
    if n_pooled := n_docs - sum(counts.values()):
        counts[None] = n_pooled
    counts = _exclude_small_sources(counts)
    n_included = sum(counts.values())
    normalizer = math.fsum(count**exponent for count in counts.values())
    shares = {
        name: min(n**exponent / normalizer, max_boost * n / n_included)
        for name, n in counts.items()
    }
    if n_excluded := n_docs - n_included:
        merge_target = None if None in counts else next(iter(counts))
        shares[None] = shares.pop(merge_target) * (
            1 + n_excluded / counts[merge_target]
        )
    return {name: max(1, round(resolution * share)) for name, share in shares.items()}


def _normalize_lane_weights(weights: SourceWeights) -> dict[str | None, int]:
    """Return the positive weights divided by their GCD, in tie-breaking order: by name, with the pool last."""
    if any(not isinstance(weight, int) or weight < 0 for weight in weights.values()):
        raise InvalidArgumentError(
            "weights must be whole numbers that are not negative, such as percentages"
        )
    divisor = math.gcd(*weights.values())
    names = sorted(
        (name for name, weight in weights.items() if weight),
        key=lambda name: (name is None, name),
    )
    normalized_weights = {name: weights[name] // divisor for name in names}
    if sum(normalized_weights.values()) > MAX_PERIOD:
        raise InvalidArgumentError(
            f"weights in lowest terms may sum to at most {MAX_PERIOD}"
        )
    return normalized_weights


def _get_source_lane(
    source: Column, weights: SourceWeights, normalized_weights: SourceWeights
) -> Column:
    """Map a source to its lane index, or to null if it has no positive weight."""
    lane_by_source = {name: lane for lane, name in enumerate(normalized_weights)}
    named_sources = [name for name in weights if name is not None]
    lane_map = F.create_map(
        *(
            F.lit(item)
            for name in named_sources
            for item in (name, lane_by_source.get(name, -1))
        )
    )
    lane_index = F.coalesce(
        lane_map.cast("map<string, int>")[source], F.lit(lane_by_source.get(None, -1))
    )
    return F.nullif(lane_index, F.lit(-1))


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _assign_schedule_slots(
    docs: DataFrame, weights: SourceWeights, source_col: str, block_rows: int, seed: int
) -> DataFrame:
    if block_rows < 1:
        raise InvalidArgumentError("a block needs at least one document")
    normalized_weights = _normalize_lane_weights(weights)
    lane_weights = list(normalized_weights.values())
    period = sum(lane_weights)
    schedule = schedule_pfair_period(lane_weights)

    df = docs.select(
        "doc_id",
        column(source_col).cast("string").alias("source"),
        row_digest(docs).alias("digest"),
    )
    df = df.withColumn(
        "lane", _get_source_lane(F.col("source"), weights, normalized_weights)
    )
    df = with_group_row_number(
        df, "lane", [F.xxhash64(F.lit(seed), "digest"), "digest"], "rank"
    )

    lane_counts = dict(df.groupBy("lane").count().collect())
    slots = {(lane, turn): slot for lane, turn, slot in schedule}
    first_missing_blocks = [
        divmod(-(-lane_counts.get(lane, 0) // block_rows), weight)
        for lane, weight in enumerate(lane_weights)
    ]
    end_slot = min(
        (
            n_periods * period + slots[lane, turn]
            for lane, (n_periods, turn) in enumerate(first_missing_blocks)
        ),
        default=0,
    )

    weight = F.get(F.lit(lane_weights).cast("array<long>"), "lane")
    block = _integer_divide(F.col("rank"), F.lit(block_rows))
    offsets_df = create_local_df(
        docs.sparkSession, schedule, "lane int, turn long, offset long"
    )
    joined_df = lookup(
        df, F.broadcast(offsets_df), {"lane": F.col("lane"), "turn": block % weight}
    )
    slot = _integer_divide(block, weight) * period + F.col("offset")
    is_selected = F.coalesce(slot < end_slot, F.lit(False))
    return joined_df.select(
        "doc_id",
        "source",
        "digest",
        F.coalesce(F.try_divide(weight, F.lit(period)), F.lit(0.0)).alias(
            "target_share"
        ),
        block.alias("block"),
        _integer_divide(block * period, weight).alias("release"),
        _integer_divide((block + 1) * period + weight - 1, weight).alias("deadline"),
        is_selected.alias("selected"),
        F.when(is_selected, slot).alias("slot"),
        F.when(is_selected, slot * block_rows + F.col("rank") % block_rows).alias(
            "position"
        ),
    )


def build_mixing_schedule(
    docs: DataFrame,
    weights: SourceWeights,
    source_col: str = "source",
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Return each document's ``block`` and ``position``, and its block's ``release``, ``deadline`` and ``slot``.

    ``weights`` maps sources to integers. The key None pools the null source with all unlisted sources; without it
    they have zero weight. The mix ends at the first slot whose source is exhausted, so it is empty if a source with
    a positive weight has no documents. Documents past that point are not ``selected`` and have no slot.
    ``position`` is the sort key of the mix; it has gaps only after a source's last block, which may be partial.
    Duplicate rows are treated as separate documents.
    """
    return _assign_schedule_slots(docs, weights, source_col, block_rows, seed).drop(
        "digest"
    )


def mix_sources(
    docs: DataFrame,
    weights: SourceWeights,
    source_col: str = "source",
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of ``docs`` selected by ``build_mixing_schedule``, unchanged and in schedule order.

    Texts are shuffled twice: once to join to their positions and once to sort. If the input has duplicate rows,
    a third shuffle deduplicates them so that each position joins to exactly one row.
    """
    schedule_df = _assign_schedule_slots(docs, weights, source_col, block_rows, seed)
    n_duplicate_groups = (
        schedule_df.groupBy("digest").count().filter(F.col("count") > 1).count()
    )
    packed_df = (
        deduplicate_rows(docs)
        if n_duplicate_groups
        else pack_rows(docs, row_digest(docs).alias("digest"))
    )
    selected_df = schedule_df.filter("selected").select("digest", "position")
    return unpack_rows(
        lookup(selected_df, packed_df, ["digest"], "inner").orderBy("position")
    )
