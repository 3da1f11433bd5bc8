"""Backward as-of join and latest-row selection.

Spark has no public as-of join. :func:`asof_join` builds one from hash
aggregates and windows over nested time buckets (by default month, then day),
so that no task ever holds a whole key:

1. Per (key, month), the last observation (a hash aggregate with map-side
   partial aggregation); a running ``max`` per key over these summaries gives,
   for each probe's month, the last observation of any earlier month. A key
   contributes one row per month here, however many rows it has.
2. Inside the months that hold a probe, the same per (key, month, day): a
   running ``max`` per (key, month) gives the last observation of any earlier
   day of that month (at most 31 rows per window).
3. Inside the days that hold a probe, observations and probes are merged in a
   running ``max`` per (key, day) ordered by time; only those days are read, so
   the largest window is one key's rows of one day.

Observations and values are packed with :func:`fundlens.functions.latest_of`,
whose order is (time, value): the latest observation wins and, at equal times,
the greatest value. The answer is the greatest of the three levels. Rows are
never multiplied: each probe gets one answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions import latest_of, truncate_time, unpack_date, unpack_time, unpack_value

_RUN = (Window.unboundedPreceding, Window.currentRow)


def _carry(summary: DataFrame, targets: DataFrame, parents: list[str], level: str) -> DataFrame:
    """For each target bucket, the greatest packed observation of earlier buckets of its parent."""
    null_key = F.lit(None).cast(summary.schema["_packed"].dataType)
    both = (summary.select(*parents, level, "_packed", F.lit(1).alias("_side"))
            .unionByName(targets.select(*parents, level, null_key.alias("_packed"), F.lit(0).alias("_side"))))
    w = Window.partitionBy(*parents).orderBy(level, "_side").rowsBetween(*_RUN)
    return (both.withColumn(f"_before_{level}", F.max("_packed").over(w))
            .where(F.col("_side") == 0).select(*parents, level, f"_before_{level}"))


def asof_join(probes: DataFrame, observations: DataFrame, by: str, probe_time: str, obs_time: str,
              value: str, matched_time: str = "matched_time", matched_value: str = "matched_value",
              buckets: tuple[str, ...] = ("month", "day")) -> DataFrame:
    """Attach to each probe the latest observation of its key at or before its time.

    ``probes`` keep all their columns and repeats; two columns are added:
    ``matched_time`` (the observation's timestamp) and ``matched_value`` (its
    ``decimal(18,4)`` value, the greatest at that time). Both are NULL when no
    observation qualifies. Observations with a NULL key, time or value are
    ignored; a match at exactly the probe time counts; there is no look-back
    limit. ``buckets`` are time units from coarse to fine (see
    :func:`fundlens.functions.truncate_time`) that bound the work per task.
    """
    levels = [f"_b{i}" for i in range(len(buckets))]

    def bucketed(df):
        for name, unit in zip(levels, buckets):
            df = df.withColumn(name, truncate_time("_t", unit))
        return df

    obs = bucketed(observations
                   .where(F.col(by).isNotNull() & F.col(obs_time).isNotNull() & F.col(value).isNotNull())
                   .select(F.col(by).alias("_key"), F.col(obs_time).cast("timestamp_ntz").alias("_t"),
                           latest_of(F.col(obs_time), F.col(value), by="timestamp").alias("_packed")))
    targets = bucketed(probes.where(F.col(by).isNotNull() & F.col(probe_time).isNotNull())
                       .select(F.col(by).alias("_key"), F.col(probe_time).cast("timestamp_ntz").alias("_t"))
                       .distinct())
    obs = obs.join(targets.select("_key").distinct(), "_key", "left_semi")

    answers = targets
    befores = []
    for i, level in enumerate(levels):
        parents = ["_key", *levels[:i]]
        scope = obs if i == 0 else obs.join(targets.select(*parents).distinct(), parents, "left_semi")
        summary = scope.groupBy(*parents, level).agg(F.max("_packed").alias("_packed"))
        carried = _carry(summary, targets.select(*parents, level).distinct(), parents, level)
        answers = answers.join(carried, [*parents, level], "left")
        befores.append(f"_before_{level}")

    finest = ["_key", *levels]
    inside = obs.join(targets.select(*finest).distinct(), finest, "left_semi")
    null_key = F.lit(None).cast(obs.schema["_packed"].dataType)
    merged = (inside.select(*finest, "_t", "_packed", F.lit(0).alias("_side"))
              .unionByName(targets.select(*finest, "_t", null_key.alias("_packed"), F.lit(1).alias("_side"))))
    w = Window.partitionBy(*finest).orderBy("_t", "_side").rowsBetween(*_RUN)
    within = (merged.withColumn("_within", F.max("_packed").over(w))
              .where(F.col("_side") == 1).select("_key", "_t", "_within"))
    answers = (answers.join(within, ["_key", "_t"], "left")
               .select(F.col("_key").alias(by), F.col("_t").alias("_probe_t"),
                       F.greatest("_within", *befores).alias("_best")))
    joined = probes.join(answers, (probes[by] == answers[by]) &
                         (probes[probe_time].cast("timestamp_ntz") == answers["_probe_t"]), "left")
    return joined.select(probes["*"], unpack_time(F.col("_best")).alias(matched_time),
                         unpack_value(F.col("_best")).alias(matched_value))


def latest_per_key(df: DataFrame, by: list[str], order: list) -> DataFrame:
    """Each key's first row by ``order`` (newest first): ``row_number() == 1``.

    Spark plans this as a window group limit, so each task keeps only its best
    row per key before the shuffle; all columns are kept unchanged.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def argmax_by_key(df: DataFrame, by: str, date: str, value: str, cutoff: str | None = None) -> DataFrame:
    """Per key, the latest ``date`` not after ``cutoff`` and the greatest ``value`` on it.

    ``date`` is a date column, ``value`` a ``decimal(18,4)``; rows with a NULL
    date or value are skipped and keys without such rows are absent. One hash
    aggregate over the packed (date, value) key.
    """
    keep = F.col(date).isNotNull() & F.col(value).isNotNull()
    if cutoff is not None:
        keep = keep & (F.col(date) <= F.lit(cutoff).cast("date"))
    best = df.where(keep).groupBy(by).agg(F.max(latest_of(F.col(date), F.col(value))).alias("_best"))
    return best.select(by, unpack_date(F.col("_best")).alias(date), unpack_value(F.col("_best")).alias(value))
