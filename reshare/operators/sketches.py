"""Bounded-memory summaries: heavy hitters.

``heavy_hitters`` runs the Misra-Gries frequent-items summary inside each
task (at most ``ceil(1/eps)`` counters, fed by vectorised per-batch counts)
and sums the per-task summaries per item.  Each task undercounts an item by
at most its own rows / (k + 1), so the summed estimate is never above the
true count and never below it by more than ``eps`` times all rows.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NULL = "\u0000null"  # stands for a null item inside the summary


def _misra_gries(capacity: int):
    def summarise(batches):
        counters: dict[str, int] = {}
        total = 0
        for pdf in batches:
            items = pdf["item"].where(pdf["item"].notna(), _NULL)
            total += len(items)
            for item, n in items.value_counts().items():
                counters[item] = counters.get(item, 0) + int(n)
            if len(counters) > capacity:
                cut = sorted(counters.values(), reverse=True)[capacity]
                counters = {k: v - cut for k, v in counters.items() if v > cut}
        rows = [(None if k == _NULL else k, v, 0) for k, v in counters.items()]
        rows.append((None, 0, total))
        yield pd.DataFrame(rows, columns=["item", "count", "rows"])
    return summarise


def heavy_hitters(df: DataFrame, item: str, phi: float, eps: float) -> DataFrame:
    """Items with count at least ``phi`` × rows are all returned and none
    below ``(phi - eps)`` × rows; ``count_estimate`` lies within
    ``eps`` × rows below the true count.  Returns ``item, count_estimate``."""
    capacity = math.ceil(1.0 / eps)
    summaries = (df.select(F.col(item).cast("string").alias("item"))
                 .mapInPandas(_misra_gries(capacity), "item string, count long, rows long"))
    summaries = summaries.cache()
    total = summaries.select(F.sum("rows")).first()[0] or 0
    merged = (summaries.where(F.col("rows") == 0).groupBy("item")
              .agg(F.sum("count").alias("count_estimate")))
    out = merged.where(F.col("count_estimate") >= F.lit((phi - eps) * total))
    return out


# The summary function runs inside Python workers; ship this module's code
# with it so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
