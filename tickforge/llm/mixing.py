"""Interleaving sources so that every prefix of the corpus holds them at their target weights.

Each source's documents form a stream of blocks of equal size. As in Pfair
scheduling, block j of a source with weight w is released at slot floor(j / w) and
due at slot ceil((j + 1) / w); taking the released block with the earliest deadline
keeps each source within one block of its target at every slot.

Weights are rounded to parts of a cycle. A cycle ends with every source exactly on
target, so one cycle's slots (a few thousand rows at most) place all blocks, and
documents find their slot by a join with that small table. When a source runs out,
the others continue with their weights scaled up, in a new phase.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CYCLE = 1000
STRETCH_BITS = 12

PHASES = "mix_source string, first long, last long, quota long, cycle long, start long, slots array<long>"


def cycle_quotas(weights: dict[str, float], cycle: int) -> dict[str, int]:
    """Whole slots of a cycle for each source, by largest remainder, one at least."""
    total = sum(weights.values())
    exact = {s: max(1.0, w / total * cycle) for s, w in weights.items()}
    scale = cycle / sum(exact.values())
    quotas = {s: max(1, int(x * scale)) for s, x in exact.items()}
    for s in sorted(exact, key=lambda s: (quotas[s] - exact[s] * scale, s))[:max(0, cycle - sum(quotas.values()))]:
        quotas[s] += 1
    return quotas


def earliest_deadline_first(quotas: dict[str, int]) -> dict[str, list[int]]:
    """The slots of one cycle that each source's blocks take."""
    cycle = sum(quotas.values())
    waiting = [(0, s, 0) for s in sorted(quotas)]  # (release, source, block)
    ready: list[tuple[int, str, int]] = []  # (deadline, source, block)
    slots: dict[str, list[int]] = {s: [] for s in quotas}
    heapq.heapify(waiting)
    for slot in range(cycle):
        while waiting and waiting[0][0] <= slot:
            _, s, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * cycle // quotas[s]), s, block))
        _, s, block = heapq.heappop(ready)
        slots[s].append(slot)
        if block + 1 < quotas[s]:
            heapq.heappush(waiting, ((block + 1) * cycle // quotas[s], s, block + 1))
    return slots


def phases(blocks: dict[str, int], weights: dict[str, float]) -> list[tuple]:
    """Rows of `PHASES`: for each source and phase, its blocks first..last and where they go."""
    left, done, start, rows = dict(blocks), dict.fromkeys(blocks, 0), 0, []
    while left:
        quotas = cycle_quotas({s: weights[s] for s in left}, max(CYCLE, 4 * len(left)))
        cycle, slots = sum(quotas.values()), earliest_deadline_first(quotas)
        end = 1 + min((n - 1) // quotas[s] * cycle + slots[s][(n - 1) % quotas[s]] for s, n in left.items())
        for s in list(left):
            taken = end // cycle * quotas[s] + bisect_left(slots[s], end % cycle)
            if taken:
                rows.append((s, done[s], done[s] + taken - 1, quotas[s], cycle, start, slots[s]))
            done[s] += taken
            left[s] -= taken
            if not left[s]:
                del left[s]
        start += end
    return rows


def mixed(docs: DataFrame, size: Column, block_size: int, weights: dict[str, float] | None = None,
          temper: float = 0.5) -> DataFrame:
    """(row, mix_source, mix_slot, mix_at) for each row of `docs`; order by mix_slot and mix_at to get the mixture.

    `row` holds the row of `docs`, `size` is what counts as its volume, `block_size` the volume of a block.
    Within a source, documents come in an order shuffled by the hash of doc_id. A document longer than a block
    takes the slot of the block it begins in. `weights` are relative targets for each source; a source without one
    is an error. Without weights a source's target is its volume to the power `temper`. No row is left out or repeated
    beyond its own repetitions. A null source counts as the source ''; null sizes count as 0; an empty table
    gives an empty one. Sources are named collections: a row for each is gathered on the driver.
    """
    shuffled = F.xxhash64(F.col("doc_id"), F.lit("mix"))
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("mix_source"),
                       F.coalesce(size, F.lit(0)).cast("long").alias("volume"), shuffled.alias("key"),
                       F.shiftright(shuffled, 64 - STRETCH_BITS).alias("stretch"))
    # Volumes are summed in two levels: a source's stretches of the hash range first, then within each stretch.
    stretches = rows.groupBy("mix_source", "stretch").agg(F.sum("volume").alias("volume"))
    before = stretches.select("mix_source", "stretch", (F.sum("volume").over(
        Window.partitionBy("mix_source").orderBy("stretch")) - F.col("volume")).alias("before"))
    totals = {r[0]: r[1] for r in stretches.groupBy("mix_source").agg(F.sum("volume")).collect()}
    weights = weights or {s: max(v, 1) ** temper for s, v in totals.items()}
    placed = phases({s: max(v, 1) // block_size + 1 for s, v in totals.items()}, weights)
    slots = docs.sparkSession.createDataFrame(placed, PHASES)
    inside = F.sum("volume").over(Window.partitionBy("mix_source", "stretch").orderBy("key", "volume")
                                  .rowsBetween(Window.unboundedPreceding, -1))
    at = F.col("before") + F.coalesce("inside", F.lit(0))
    block = F.floor(F.col("mix_at") / block_size)
    turn = block - F.col("first")
    slot = (F.col("start") + F.floor(turn / F.col("quota")) * F.col("cycle") + F.get("slots", (turn % F.col("quota")).cast("int")))
    return (rows.withColumn("inside", inside).join(before, ["mix_source", "stretch"])
            .select("row", "mix_source", at.alias("mix_at"))
            .join(F.broadcast(slots.withColumnRenamed("mix_source", "s")),
                  (F.col("s") == F.col("mix_source")) & block.between(F.col("first"), F.col("last")))
            .select("row", "mix_source", slot.alias("mix_slot"), "mix_at"))
