"""As-of lookup: the latest event at or before each probe's position.

A range join followed by a top-1 grows as probes x history. Instead the
distinct probe positions of a key cut its history into spans, each of which
ends at a position:

1. positions are cut into buckets of ``bucket_width``, and an equi-join on
   ``(key, bucket)`` finds the one span in which an event lies; events after
   the last position of their bucket share a span without an end;
2. an ordinary aggregation finds the latest event of every span (partial
   aggregation absorbs hot keys);
3. a running ``last(..., ignorenulls)`` window carries the latest event forward
   to spans without one. Its partitions hold one row per span, not one per event.

An event takes part once, however many probes come after it. When the spans are
few (checked against ``broadcast_probes``), they are broadcast and the event log
is never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W


def asof_latest(probes: DataFrame, events: DataFrame, keys: Sequence[str], probe_pos: str,
                event_pos: str, payload: Sequence[str], probe_key: Sequence[str],
                tie: str | None = None, bucket_width: int = 10_000,
                out: str = "event", broadcast_probes: int = 10_000) -> DataFrame:
    """Attach to each probe row the latest event with equal ``keys`` and
    ``event_pos <= probe_pos`` (ties on position broken by ``tie``, larger wins).

    ``probe_key`` names the columns that identify a probe row; a row with a null
    in them gets no event. The result is ``probes`` with one struct column ``out``
    holding ``pos``, ``tie`` and the ``payload`` columns, NULL when no event qualifies.
    """
    keys = list(keys)
    tie_col = F.col(tie) if tie else F.lit(0).cast("long")
    bucket = lambda pos: F.floor(F.col(pos) / bucket_width)
    pr = probes.withColumn("_end", F.col(probe_pos).cast("long"))
    ends = pr.select(*keys, "_end").dropna().distinct().withColumn("_b", bucket("_end"))
    few = ends.limit(broadcast_probes + 1).count() <= broadcast_probes
    sent = F.broadcast if few else lambda df: df

    ev = (events.join(sent(ends.select(*keys).distinct()), keys, "left_semi")
          .select(*keys, F.struct(F.col(event_pos).cast("long").alias("pos"), tie_col.alias("tie"), *payload).alias("_e"))
          .where("_e.pos is not null").withColumn("_b", bucket("_e.pos")))
    before = F.lag("_end").over(W.partitionBy(*keys, "_b").orderBy("_end"))
    spans = sent(ends.withColumn("_start", before)).alias("s")
    inside = reduce(lambda a, b: a & b, [F.col(f"e.{c}") == F.col(f"s.{c}") for c in [*keys, "_b"]])
    inside &= (F.col("_e.pos") <= F.col("_end")) & (F.col("_start").isNull() | (F.col("_e.pos") > F.col("_start")))
    latest = (ev.alias("e").join(spans, inside, "left")
              .groupBy(*[F.col(f"e.{c}").alias(c) for c in [*keys, "_b"]], "_end").agg(F.max("_e").alias("_e")))

    marks = latest.withColumn("_probe", F.lit(False)).unionByName(
        ends.withColumns({"_e": F.lit(None).cast(latest.schema["_e"].dataType), "_probe": F.lit(True)}))
    w = (W.partitionBy(*keys).orderBy("_b", F.asc_nulls_last("_end"), "_probe")
         .rowsBetween(W.unboundedPreceding, W.currentRow))
    found = marks.withColumn("_e", F.last("_e", ignorenulls=True).over(w)).where("_probe").select(*keys, "_end", "_e")
    named = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in probe_key])
    return pr.join(found, [*keys, "_end"], "left").select(*probes.columns, F.when(named, F.col("_e")).alias(out))
