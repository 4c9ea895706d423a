"""Generic DataFrame operators used by the flatteners, gold marts and acquisition jobs.

Each takes column names as arguments. The ones that order rows inside a group (``running_offset``,
``dense_index``, ``ordered_join``) work in fixed-size blocks of the ordering column, so a group
holding a large share of all rows is never sorted or collected by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096


def explode_items(df: DataFrame, column: str = "items", position: str | None = None) -> DataFrame:
    """One row per array element, keeping the other columns; null or empty arrays give no rows."""
    others = [c for c in df.columns if c != column]
    if position:
        return df.select(*others, F.posexplode(column).alias(position, "item"))
    return df.select(*others, F.explode(column).alias("item"))


def union_by_name(*frames: DataFrame, allow_missing: bool = False) -> DataFrame:
    """Bag union matched on column names."""
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other, allowMissingColumns=allow_missing)
    return out


def grouped_count(df: DataFrame, keys: list[str | Column], column: str, alias: str = "n") -> DataFrame:
    """Non-null values of ``column`` per group; a group of nulls counts 0."""
    return df.groupBy(*keys).agg(F.count(column).alias(alias))


def latest_distinct(df: DataFrame, key: str, order: str, columns: list[str], keep_order: bool = False) -> DataFrame:
    """Distinct ``columns`` of each key's rows on its greatest ``order`` value, in one pass.

    Each distinct state is aggregated with the last ``order`` it was seen on; a state belongs to
    the newest snapshot exactly when that last value equals the key's greatest one. Both steps
    run on the aggregated states (the second reuses the first's shuffle), so the input is read
    once and a hot key is collapsed map-side before any shuffle. ``keep_order`` adds the newest
    ``order`` value as a column.
    """
    states = df.groupBy(*columns).agg(F.max(order).alias("__last"))
    newest = states.groupBy(key).agg(F.max("__last").alias("__newest"))
    cond = [states[key].eqNullSafe(newest[key]), states["__last"] == newest["__newest"]]
    kept = states.join(newest, cond, "left_semi")
    return kept.withColumnRenamed("__last", order) if keep_order else kept.drop("__last")


def previous_snapshot(
    df: DataFrame, key: str, order: str, columns: list[str], prefix: str = "prev_", newest: int | None = None
) -> DataFrame:
    """For each row, the values of ``columns`` on the key's previous ``order`` value.

    ``df`` must hold one row per (key, order), e.g. a daily aggregate, so a window partition is
    one key's history of days. ``newest`` returns only each key's newest ``newest`` rows; the
    rank filter comes before the ``lead``, which Spark plans as a group limit ahead of the shuffle.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    leads = {f"{prefix}{c}": F.lead(c).over(w) for c in columns}
    if newest is None:
        return df.withColumns(leads)
    ranked = df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= newest + 1)
    return ranked.withColumns(leads).where(F.col("__rank") <= newest).drop("__rank")


def sort_desc(df: DataFrame, column: str, *tie_break: str | Column) -> DataFrame:
    """Global sort by ``column`` descending with nulls last."""
    return df.orderBy(F.desc_nulls_last(column), *tie_break)


def attach_profile(facts: DataFrame, profiles: DataFrame, key: str = "channelId") -> DataFrame:
    """Inner equi-join of facts and profile versions on ``key``; unmatched rows vanish.

    No strategy hint: adaptive execution broadcasts a side at runtime when its measured size is
    small and otherwise sort-merges, splitting skewed keys.
    """
    return facts.join(profiles, key, "inner")


def running_offset(
    df: DataFrame, group: list[str], order: str, size: str | None = None, block: int = BLOCK
) -> DataFrame:
    """Adds ``offset``: the sum of ``size`` (1 per row by default) over earlier rows of the group.

    ``order`` must be a non-null integer, unique within a group. Rows are cut into blocks of
    ``block`` consecutive order values: block totals are prefix-summed per group (one small row
    per block), and rows are ranked inside their block, so no task holds more than one block of
    a group.
    """
    weight = F.col(size) if size else F.lit(1)
    with_block = df.withColumn("__block", F.floor(F.col(order) / block)).withColumn("__w", weight.cast("bigint"))
    blocks = with_block.groupBy(*group, "__block").agg(F.sum("__w").alias("__total"))
    before = Window.partitionBy(*group).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    block_start = blocks.withColumn("__start", F.coalesce(F.sum("__total").over(before), F.lit(0))).drop("__total")
    inside = Window.partitionBy(*group, "__block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = with_block.withColumn("__inside", F.coalesce(F.sum("__w").over(inside), F.lit(0)))
    return (
        ranked.join(block_start, [*group, "__block"])
        .withColumn("offset", F.col("__start") + F.col("__inside"))
        .drop("__block", "__w", "__start", "__inside")
    )


def dense_index(df: DataFrame, group: list[str], order: str, alias: str = "index", block: int = BLOCK) -> DataFrame:
    """Number rows 0, 1, 2, ... per group in ``order`` (unique integers per group)."""
    return running_offset(df, group, order, None, block).withColumnRenamed("offset", alias)


def ordered_join(
    df: DataFrame, group: list[str], order: str, value: str | Column, sep: str = ",", alias: str = "joined", block: int = BLOCK
) -> DataFrame:
    """Join ``value`` per group in ``order`` with ``sep``; null values are skipped.

    Strings are joined per block of order values first, then the block strings per group, so
    only the output row itself grows with the group.
    """
    val = F.col(value) if isinstance(value, str) else value
    pieces = (
        df.withColumn("__block", F.floor(F.col(order) / block))
        .groupBy(*group, "__block")
        .agg(
            F.array_join(
                F.transform(F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"), val.alias("v")))), lambda x: x.v),
                sep,
            ).alias("__piece"),
            F.count(val).alias("__n"),
        )
    )
    return pieces.groupBy(*group).agg(
        F.array_join(
            F.transform(
                F.sort_array(F.collect_list(F.when(F.col("__n") > 0, F.struct(F.col("__block").alias("o"), F.col("__piece").alias("v"))))),
                lambda x: x.v,
            ),
            sep,
        ).alias(alias),
        F.sum("__n").alias(f"{alias}_count"),
    )


def value_range(value: Column) -> Column:
    """The number of a range less than one percent wide that holds a value; ranges are in order of value."""
    number = value.cast("double")
    return F.floor(F.signum(number) * F.log10(F.abs(number) + 1) * 256)


def exact_median(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The median of a non-null numeric column per group: ``keys, n, median``.

    With an even number of rows it is the mean of the two middle ones. Rows are first counted per
    distinct value, and the values put into ranges less than one percent wide. Only the ranges that hold
    a middle row are then ordered, so no task ever sorts or collects a large group.
    """
    counts = df.groupBy(*keys, F.col(value).alias("__value")).agg(F.count("*").alias("__n"))
    counts = counts.withColumn("__range", value_range(F.col("__value")))
    ranges = counts.groupBy(*keys, "__range").agg(F.sum("__n").alias("__held"))
    up_to, whole = Window.partitionBy(*keys).orderBy("__range"), Window.partitionBy(*keys)
    ranges = ranges.withColumns({"__before": F.sum("__held").over(up_to) - F.col("__held"), "n": F.sum("__held").over(whole)})
    low, high = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    middle = ranges.where((F.col("__before") < high) & (F.col("__before") + F.col("__held") >= low)).drop("__held")
    inside = Window.partitionBy(*keys, "__range").orderBy("__value")
    placed = counts.join(middle, [*keys, "__range"]).withColumn("__last", F.col("__before") + F.sum("__n").over(inside))

    # Two 64-bit integers can add up to more than 64 bits.
    exact = "double" if dict(df.dtypes)[value] == "double" else "decimal(20,0)"

    def at(place: Column) -> Column:
        return F.min(F.when(F.col("__last") >= place, F.col("__value"))).cast(exact)

    return placed.groupBy(*keys, "n").agg(((at(low) + at(high)) / 2).cast("double").alias("median"))


def ranked(df: DataFrame, keys: list[str], value: str, alias: str = "rank") -> DataFrame:
    """Adds each row's place by ``value`` within its group, greatest first; equal values share a place.

    Rows without a value have none. Like :func:`exact_median`, this orders counts per distinct value in
    narrow ranges of values, so a large group is never sorted by one task. ``keys`` must not be null.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("__n"))
    counts = counts.withColumn("__range", value_range(F.col(value)))
    above = Window.partitionBy(*keys).orderBy(F.desc("__range")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy(*keys, "__range").agg(F.sum("__n").alias("__held"))
    ranges = ranges.withColumn("__above", F.coalesce(F.sum("__held").over(above), F.lit(0))).drop("__held")
    inside = Window.partitionBy(*keys, "__range").orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    places = counts.join(ranges, [*keys, "__range"]).withColumn(alias, F.col("__above") + F.coalesce(F.sum("__n").over(inside), F.lit(0)) + 1)
    return df.join(places.select(*keys, value, alias), [*keys, value], "left")
