"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_marked(left: DataFrame, right: DataFrame, on: list[str] | str,
                     marker: str = "matched") -> DataFrame:
    """Left outer equi-join that tells "no match" from "matched a NULL".

    ``marker`` is true on every joined row, even when the right side's columns
    are NULL, and false when the left row found no partner. NULL keys never match.
    """
    on = [on] if isinstance(on, str) else on
    joined = left.join(right.withColumn("_hit", F.lit(True)), on, "left")
    return joined.withColumn(marker, F.coalesce(F.col("_hit"), F.lit(False))).drop("_hit")
