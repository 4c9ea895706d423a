"""Mix sources to target weights: repeat or thin out documents so each source gets its share.

Everything is DataFrame work. Sizes are summed per source, targets follow from the sums, and each
document then decides by itself how often it is taken.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.llm.common import stored, uniform, word_count

#: Steps in which a source's documents are drawn; a step holds about 1/4096 of the source.
STEPS = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Targets per source from ``(source, source_size)``, one row per source.

    The sources, ordered by code point with null last, take the ``weights`` in turn. They divide
    ``share`` times the total size by weight. No target exceeds ``most`` times its source's size;
    what such a source leaves is divided among the others, again by weight.

    Filling the sources in the order in which they reach their limit, the common level is the
    greatest of ``(what is left) / (weights left)``, so one pass over the sorted sources finds it.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
    weighted = weighted.withColumn("limit", F.col("source_size") * F.lit(float(most)))
    everyone = Window.partitionBy()
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(everyone) * F.lit(float(share))
    left = total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weights_left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    levels = weighted.withColumn("level", left / weights_left)
    target = F.least(F.col("limit"), F.max("level").over(everyone) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def mix_plan(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2, seed: int = 17) -> DataFrame:
    """How often to take each document of ``docs(doc_id, text, source)``.

    Adds ``size`` (words; null text 0), ``source_size``, ``target`` (both of the document's
    source), ``copies`` and ``taken`` (``size * copies``) to the columns of ``docs``, replacing
    columns of those names. A source with target rate ``r`` takes each document ``floor(r)``
    times, and once more if the document's hash falls below a cut. The cut is the fraction of
    ``r``, moved to the step at which the words drawn come nearest the target; long documents
    would otherwise pull small sources far off. Equal rows decide alike, reruns agree, and null
    sources count as one source. An empty table gives an empty plan.
    """
    docs = docs.drop("size", "source_size", "target", "copies", "taken")
    sized = docs.withColumn("size", word_count(F.col("text"))).withColumn("__step", _step(seed))
    steps = sized.groupBy("source", "__step").agg(F.sum("size").alias("words"))
    steps = stored(steps, "mix-steps")
    targets = source_targets(steps.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = targets.withColumn("whole", F.floor(rate + 1e-12))
    missing = F.col("target") - F.col("whole") * F.col("source_size")
    drawn = F.sum("words").over(Window.partitionBy("source").orderBy("__step"))
    # The candidates for the cut are "nothing" and the end of each step.
    ends = steps.select("source", (F.col("__step") + 1).alias("cut"), drawn.alias("drawn"))
    ends = ends.unionByName(steps.select("source", F.lit(0).cast("long").alias("cut"), F.lit(0).cast("long").alias("drawn")).distinct())
    cuts = (
        ends.join(targets.withColumnRenamed("source", "__of"), F.col("source").eqNullSafe(F.col("__of")))
        .groupBy("source", "source_size", "target", "whole")
        .agg(F.min(F.struct(F.abs(F.col("drawn") - missing), F.col("cut"))).getField("cut").alias("cut"))
    )
    cuts = stored(cuts.withColumnRenamed("source", "__of"), "mix-cuts")
    copies = F.col("whole") + (F.col("__step") < F.col("cut")).cast("long")
    planned = sized.join(cuts, F.col("source").eqNullSafe(F.col("__of")))
    planned = planned.withColumn("copies", copies).withColumn("taken", F.col("size") * F.col("copies"))
    return planned.select(*docs.columns, "size", "source_size", "target", "copies", "taken")


def emit_mix(plan: DataFrame) -> DataFrame:
    """The mixed corpus: each planned document once per copy, numbered from 1 in ``copy``."""
    taken = plan.where("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("copies", "taken")


def _step(seed: int) -> Column:
    return F.floor(uniform(F.lit(seed), F.col("doc_id"), F.col("text")) * STEPS)
