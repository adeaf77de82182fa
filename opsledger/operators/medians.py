"""Exact medians of what came before, for histories of any length."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StructField, StructType


def earlier_medians(counts: DataFrame, keys: list[str], day: str, value: str, n: str) -> DataFrame:
    """Adds to each row how many values its ``keys`` had on earlier days (``earlier``) and their median (``usual``, null if none).

    A row stands for ``n`` equal whole-number values of a day.  Each history is read once in order
    of its days, so the time grows with its rows; only its distinct values are kept in memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner = date = None
        low, high, times, today = [], [], {}, []  # values up to the middle one (negated), those above, and how often each came
        total = below = 0
        for batch in batches:
            earlier, usual = [], []
            rows = zip(*[batch.column(c).to_pylist() for c in (*keys, day, value, n)], strict=True)
            for *key, now, amount, count in rows:
                if key != owner:
                    low, high, times, today, total, below = [], [], {}, [], 0, 0
                elif now != date:
                    for new, more in today:
                        lower = bool(low) and new <= -low[0]
                        if new not in times:
                            heappush(low if lower else high, -new if lower else new)
                        times[new] = times.get(new, 0) + more
                        total, below = total + more, below + more * lower
                        half = (total + 1) // 2
                        while below < half:
                            moved = heappop(high)
                            heappush(low, -moved)
                            below += times[moved]
                        while below - times[-low[0]] >= half:
                            moved = -heappop(low)
                            heappush(high, moved)
                            below -= times[moved]
                    today = []
                owner, date = key, now
                today.append((amount, count))
                earlier.append(total)
                usual.append((-low[0] + (-low[0] if below > total // 2 else high[0])) / 2 if total else None)
            yield pa.record_batch([*batch.columns, pa.array(earlier, pa.int64()), pa.array(usual, pa.float64())],
                                  names=[*batch.schema.names, "earlier", "usual"])

    ordered = counts.repartition(*keys).sortWithinPartitions(*keys, day)
    found = [StructField("earlier", LongType()), StructField("usual", DoubleType())]
    return ordered.mapInArrow(run, StructType([*counts.schema, *found]))
