"""Mixing sources to target weights with a proportionally fair (Pfair) schedule.

Every source is cut into blocks of text of equal size. Block ``i`` of a source with weight ``w``
may start once the ideal, perfectly smooth mixture has reached its beginning (its release) and
must be placed before the ideal mixture has passed its end (its deadline). Filling one slot after
the other with the released block whose deadline is earliest meets all deadlines, so at every slot
each source is less than one block away from its target share.

Weights are whole parts. With ``a`` parts for a source, the ideal mixture passes exactly ``a`` of its
blocks per cycle, so each cycle starts afresh and repeats: only one cycle is scheduled for each set
of sources that still have text. A source that runs out leaves its share to the others.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_CHARS = 65_536
CYCLE_PARTS = 1_000
ROWS_PER_BUCKET = 1_000


def cycle_slots(parts: dict, blocks: dict) -> dict[object, list[int]]:
    """Earliest-deadline-first slots of one cycle in which source ``s`` has ``blocks[s] <= parts[s]`` blocks."""
    names = list(parts)
    a = np.array([parts[s] for s in names], dtype=object)
    q = np.array([blocks[s] for s in names], dtype=object)
    waiting = []
    for k, s in enumerate(names):
        # The ideal mixture has passed sum(min(q, a * i / a_s)) blocks when source s has passed i.
        passed = [int(np.minimum(q * a[k], a * i).sum()) for i in range(q[k] + 1)]
        waiting += [(passed[i] // a[k], -(-passed[i + 1] // a[k]), k) for i in range(q[k])]
    waiting.sort()
    slots: dict[object, list[int]] = {s: [] for s in names}
    ready: list[tuple[int, int]] = []
    at = 0
    for slot in range(len(waiting)):
        while at < len(waiting) and waiting[at][0] <= slot:
            heapq.heappush(ready, waiting[at][1:])
            at += 1
        deadline, k = heapq.heappop(ready)
        if slot >= deadline:
            raise AssertionError("a block missed its deadline")
        slots[names[k]].append(slot)
    return slots


@dataclass
class Phase:
    """Equal cycles in a row. Blocks and slots before the phase, per cycle, and the cycle's slots."""

    first_slot: int
    slots: int
    cycle: dict[object, list[int]]


class Schedule:
    """The slot of every block. Its size depends on the sources and the cycle, not on the data."""

    def __init__(self, parts: dict, blocks: dict):
        left = {s: n for s, n in blocks.items() if n > 0}
        done = dict.fromkeys(left, 0)
        self.phases: list[Phase] = []
        self.first_blocks: dict[object, list[int]] = {s: [] for s in left}
        slot = 0
        while left:
            active = {s: parts[s] for s in left}
            whole = min(left[s] // active[s] for s in left)
            per_cycle = active if whole else {s: min(left[s], active[s]) for s in left}
            length, cycles = sum(per_cycle.values()), max(whole, 1)
            self.phases.append(Phase(slot, length, cycle_slots(active, per_cycle)))
            for s, n in per_cycle.items():
                self.first_blocks[s].append(done[s])
                done[s] += n * cycles
                left[s] -= n * cycles
            left = {s: n for s, n in left.items() if n}
            slot += length * cycles

    def slot(self, source, block: int) -> int:
        starts = self.first_blocks[source]
        phase = self.phases[k := bisect_right(starts, block) - 1]
        cycle, within = divmod(block - starts[k], len(phase.cycle[source]))
        return phase.first_slot + cycle * phase.slots + phase.cycle[source][within]


def root_weights(sizes: dict, total_parts: int = CYCLE_PARTS) -> dict:
    """Weights that follow the square root of each source's size, so that small sources count for more."""
    roots = {s: n ** 0.5 for s, n in sizes.items()}
    total = sum(roots.values()) or 1.0
    return {s: max(1, round(total_parts * r / total)) for s, r in roots.items()}


def mix_sources(docs: DataFrame, weights: dict | None = None, block_chars: int = BLOCK_CHARS,
                source_column: str = "source", text_column: str = "text",
                id_column: str = "doc_id") -> DataFrame:
    """Place every document in a mixture of the sources.

    Adds ``mix_weight`` (the source's share of the parts), ``mix_slot`` and ``mix_offset``; sorting
    by the last two gives the mixture. All other columns and all rows are kept, repeated ones too;
    input columns with these three names are replaced. Rows without a source form a source of their
    own. ``weights`` maps sources to whole parts; a source it doesn't name has one part. Without
    it, ``root_weights`` applies. A document belongs to the block in which it starts.

    Inside a source the order is that of a hash of the id, or of the text where there is no id. Positions come from sums per bucket of
    about ``ROWS_PER_BUCKET`` rows, so a source of any size is spread over many tasks.
    """
    ours = ["mix_weight", "mix_slot", "mix_offset"]
    docs = docs.drop(*ours)
    names = docs.columns
    # Numbered columns can't clash with those added on the way.
    numbered = {name.lower(): f"c{i}" for i, name in enumerate(names)}
    source_column, text_column, id_column = (numbered[c.lower()] for c in (source_column, text_column, id_column))
    docs = docs.toDF(*numbered.values())
    source, size = F.col(source_column), F.coalesce(F.length(text_column), F.lit(0)).cast("long") + 1
    # In a fixed order, as equal deadlines go to the earlier source.
    by_source = docs.groupBy(source).agg(F.count("*"), F.sum(size)).orderBy(source).collect()
    sizes = {r[0]: (r[1], r[2]) for r in by_source}
    buckets = max([1, *(-(-n // ROWS_PER_BUCKET) for n, _ in sizes.values())])
    parts = root_weights({s: n for s, (_, n) in sizes.items()}) if weights is None else {
        s: int(weights.get(s, 1)) for s in sizes}
    if any(p < 1 for p in parts.values()):
        raise ValueError("weights are whole parts of at least 1")
    schedule = Schedule(parts, {s: -(-n // block_chars) for s, (_, n) in sizes.items()})
    total = sum(parts.values())

    order = F.xxhash64(F.coalesce(F.col(id_column).cast("string"), F.col(text_column)))
    keyed = docs.withColumns({"_source": source, "_size": size, "_order": order,
                              "_bucket": F.floor((order.cast("double") / 2.0**64 + 0.5) * buckets)})
    light = docs.select(source.alias("_source"), size.alias("_size"),
                        F.floor((order.cast("double") / 2.0**64 + 0.5) * buckets).alias("_bucket"))
    sums = light.groupBy("_source", "_bucket").agg(F.sum("_size").alias("_n"))
    before = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(F.col("_source").alias("_s"), F.col("_bucket").alias("_b"),
                         F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_source", "_bucket").orderBy("_order", id_column).rowsBetween(
        Window.unboundedPreceding, 0)
    placed = keyed.withColumn("_within", F.sum("_size").over(inside) - F.col("_size"))
    placed = placed.join(starts, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_bucket") == F.col("_b")))
    placed = placed.withColumn("mix_offset", F.col("_start") + F.col("_within"))

    @F.pandas_udf("long")
    def slot(sources: pd.Series, blocks: pd.Series) -> pd.Series:
        return pd.Series([schedule.slot(None if pd.isna(s) else s, b) for s, b in zip(sources, blocks)], dtype="int64")

    @F.pandas_udf("double")
    def weight(sources: pd.Series) -> pd.Series:
        return pd.Series([parts[None if pd.isna(s) else s] / total for s in sources], dtype="float64")

    found = placed.withColumns({"mix_slot": slot("_source", F.floor(F.col("mix_offset") / block_chars)),
                                "mix_weight": weight("_source")})
    return found.select(*docs.columns, *ours).toDF(*names, *ours)
