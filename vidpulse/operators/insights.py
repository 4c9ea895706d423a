"""Reports that answer questions about channels, videos, phrases and topics.

Videos and channels recur in many captures, so every report first reduces its input with a group-by
that Spark counts up before the shuffle. Windows then only run over what is left: the channels of one
file, the days of one channel, or counts per distinct value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidpulse.functions.casts import cast_counter, parse_timestamp
from vidpulse.functions.metrics import days_between
from vidpulse.operators.gold import daily_views, growth_between_newest
from vidpulse.operators.relational import exact_median, latest_distinct, ranked, union_by_name


def phrase_leaderboard(counters: DataFrame, search: DataFrame) -> DataFrame:
    """Channels of each phrase's newest file by views, with their rank in the phrase's file before it.

    ``counters`` are bronze channels items with the ``phrase`` and ``dateRead`` of their file, and
    ``search`` is the silver search history, which gives the titles. Equal views share a rank, and a
    channel without a readable count has none.
    """
    file = ["phrase", "dateRead"]
    views = counters.where("item.id is not null").groupBy(*file, F.col("item.id").alias("channelId")).agg(F.max(cast_counter(F.col("item.statistics.viewCount"))).alias("views"))
    newest = Window.partitionBy("phrase").orderBy(F.desc("dateRead"))
    dates = views.select(*file).distinct().withColumn("age", F.row_number().over(newest)).where("age <= 2")
    most_first = Window.partitionBy(*file).orderBy(F.desc_nulls_last("views"))
    ranked = views.join(dates, file).withColumn("rank", F.when(F.col("views").isNotNull(), F.rank().over(most_first)))
    before = ranked.where("age = 2").select("phrase", "channelId", F.col("rank").alias("previous_rank"))
    titles = search.groupBy("channelId").agg(F.max_by("channelTitle", F.struct("dateRead", "channelTitle")).alias("channelTitle"))
    return ranked.where("age = 1").join(before, ["phrase", "channelId"], "left").join(titles, "channelId", "left").select(
        "phrase", "channelId", "channelTitle", "dateRead", "views", "rank", "previous_rank"
    )


def similar_channels(hits: DataFrame, top: int = 10) -> DataFrame:
    """For each channel, the ``top`` others that the same searches find most often.

    ``hits`` has ``file_name`` and ``channelId``. Channels are as similar as the files that found both,
    divided by the files that found either. Each pair is counted once and then listed for both.
    """
    found = hits.where("channelId is not null").distinct()
    files = found.groupBy("channelId").agg(F.count("*").alias("files"))
    other = found.withColumnRenamed("channelId", "b")
    common = found.withColumnRenamed("channelId", "a").join(other, "file_name").where("a < b").groupBy("a", "b").agg(F.count("*").alias("n_common"))
    sized = common.join(files.select(F.col("channelId").alias("a"), F.col("files").alias("files_a")), "a")
    sized = sized.join(files.select(F.col("channelId").alias("b"), F.col("files").alias("files_b")), "b")
    pairs = sized.select("a", "b", "n_common", (F.col("n_common") / (F.col("files_a") + F.col("files_b") - F.col("n_common"))).alias("similarity"))
    both = union_by_name(pairs, pairs.select(F.col("a").alias("b"), F.col("b").alias("a"), "n_common", "similarity"))
    order = Window.partitionBy("a").orderBy(F.desc("similarity"), "b")
    return both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        F.col("a").alias("channelId"), "rank", F.col("b").alias("similarChannelId"), "n_common", "similarity"
    )


def video_days(videos: DataFrame) -> DataFrame:
    """Each video's greatest counts on each day: ``channelId, videoId, dateRead, views, likes, comments``.

    ``videos`` are bronze video items with ``dateRead``; those without a channel or an id are left out.
    """
    item = F.col("item")
    counts = {"views": "viewCount", "likes": "likeCount", "comments": "commentCount"}
    known = videos.where(item.id.isNotNull() & item.snippet.channelId.isNotNull())
    return known.groupBy(item.snippet.channelId.alias("channelId"), item.id.alias("videoId"), "dateRead").agg(
        *(F.max(cast_counter(item.statistics.getField(field))).alias(name) for name, field in counts.items())
    )


def newest_days(days: DataFrame) -> DataFrame:
    """The row of each video's newest day."""
    newest = Window.partitionBy("channelId", "videoId").orderBy(F.desc("dateRead"))
    return days.withColumn("age", F.row_number().over(newest)).where("age = 1").drop("age")


def video_ratios(videos: DataFrame) -> DataFrame:
    """Each video's newest day and views, with the median of its channel and the ratio to it.

    ``videos`` are bronze video items with ``dateRead``. Videos without a readable count on their newest
    day are left out. The ratio is null where the median is 0.
    """
    newest = newest_days(video_days(videos)).where("views is not null").select("channelId", "videoId", "dateRead", "views")
    usual = exact_median(newest, ["channelId"], "views").select("channelId", F.col("median").alias("median_views"))
    return newest.join(usual, "channelId").withColumn("ratio", F.try_divide(F.col("views").cast("double"), F.col("median_views")))


def breakout_videos(videos: DataFrame) -> DataFrame:
    """The :func:`video_ratios` of each video, with a title of its newest day."""
    item = F.col("item")
    titles = videos.where(item.snippet.title.isNotNull()).groupBy(
        item.snippet.channelId.alias("channelId"), item.id.alias("videoId"), "dateRead"
    ).agg(F.min(item.snippet.title).alias("title"))
    return video_ratios(videos).join(titles, ["channelId", "videoId", "dateRead"], "left").select(
        "channelId", "videoId", "title", "views", "median_views", "ratio"
    )


def channel_engagement(videos: DataFrame) -> DataFrame:
    """Likes and comments per view of each channel, from the newest counts of its videos.

    ``videos`` are bronze video items with ``dateRead``. A rate only takes in videos that have both of
    its counts, and is null without any views among them. Sums are exact beyond 64 bits.
    """
    newest = newest_days(video_days(videos))

    def total(value: str, other: str | None = None):
        known = F.col(value) if other is None else F.when(F.col(other).isNotNull(), F.col(value))
        return F.sum(known.cast("decimal(20,0)")).cast("decimal(38,0)")

    sums = newest.groupBy("channelId").agg(
        F.count("*").alias("n_videos"),
        *(total(c).alias(c) for c in ("views", "likes", "comments")),
        *(total(c, "views").cast("double").alias(f"{c}_seen") for c in ("likes", "comments")),
        *(total("views", c).cast("double").alias(f"views_with_{c}") for c in ("likes", "comments")),
    )
    return sums.select(
        "channelId", "n_videos", "views", "likes", "comments",
        F.try_divide("likes_seen", "views_with_likes").alias("like_rate"),
        F.try_divide("comments_seen", "views_with_comments").alias("comment_rate"),
    )


def views_by_video_age(videos: DataFrame) -> DataFrame:
    """The median views of each channel's videos at each age in days.

    ``videos`` are bronze video items with ``dateRead``. A video is published on the day of its earliest
    readable publish time in the whole history. Videos without one, days without a readable count and
    days before the publication are left out.
    """
    item = F.col("item")
    published = videos.groupBy(item.snippet.channelId.alias("channelId"), item.id.alias("videoId")).agg(
        F.to_date(F.min(parse_timestamp(item.snippet.publishedAt))).alias("published")
    )
    seen = video_days(videos).where("views is not null").join(published.where("published is not null"), ["channelId", "videoId"])
    aged = seen.select("channelId", days_between(F.col("dateRead"), F.col("published")).alias("age_days"), "views").where("age_days >= 0")
    return exact_median(aged, ["channelId", "age_days"], "views").select(
        "channelId", "age_days", F.col("n").alias("n_videos"), F.col("median").alias("median_views")
    )


def view_forecast(channels: DataFrame, days_ahead: int = 30) -> DataFrame:
    """Each channel's views ``days_ahead`` days after its newest day, by its least-squares line.

    ``channels`` is the silver counter history; a day counts with its greatest views. The sums behind
    the line are exact integers, so very large counts that differ little still give a slope. Null with
    a single day.
    """
    daily = channels.where("channelId is not null").groupBy("channelId", "dateRead").agg(F.max("viewCount").alias("v")).where("v is not null")
    # Days since 2000 keep the products within 38 digits.
    day, v = F.datediff("dateRead", F.lit("2000-01-01").cast("date")).cast("decimal(20,0)"), F.col("v").cast("decimal(20,0)")
    wide = "decimal(38,0)"
    sums = daily.groupBy("channelId").agg(
        F.max("dateRead").alias("last_date"),
        F.count("*").alias("n_days"),
        F.max_by("v", "dateRead").alias("views"),
        F.min("v").alias("least"),
        F.max("v").alias("most"),
        F.sum(day).cast(wide).alias("x"),
        F.sum(v).cast(wide).alias("y"),
        F.sum((day * day).cast(wide)).cast(wide).alias("xx"),
        F.sum((day * v).cast(wide)).cast(wide).alias("xy"),
    )
    n, ahead = F.col("n_days").cast("decimal(20,0)"), F.datediff("last_date", F.lit("2000-01-01").cast("date")) + days_ahead
    rise = ((n * F.col("xy")).cast(wide) - (F.col("x") * F.col("y")).cast(wide)).cast("double")
    spread = ((n * F.col("xx")).cast(wide) - (F.col("x") * F.col("x")).cast(wide)).cast("double")
    beyond = ((n * ahead.cast("decimal(20,0)")).cast(wide) - F.col("x")).cast("double") / F.col("n_days")
    line = F.col("y").cast("double") / F.col("n_days") + F.try_divide(rise, spread) * beyond
    level = F.when(F.col("least") == F.col("most"), F.col("most").cast("double")).otherwise(line)
    return sums.select("channelId", "last_date", "n_days", "views", F.when(F.col("n_days") > 1, level).alias("forecast_views"))


def topic_popularity(channels: DataFrame) -> DataFrame:
    """Views and daily growth of the channels of each topic, and of those without any.

    ``channels`` is the silver counter history. A channel counts with its newest day, in full for each of
    its topics. Sums are exact beyond 64 bits, and null if all their values are.
    """
    known = channels.where("channelId is not null")
    newest = latest_distinct(known, "channelId", "dateRead", ["channelId", "viewCount", "topicCategories"])
    views = newest.groupBy("channelId").agg(F.max("viewCount").alias("views"))
    topics = newest.select("channelId", F.explode("topicCategories").alias("topic")).where("topic is not null").distinct()
    counted = views.join(growth_between_newest(known), "channelId", "left").join(topics, "channelId", "left")
    return counted.groupBy("topic").agg(
        F.count("*").alias("n_channels"),
        F.sum(F.col("views").cast("decimal(20,0)")).cast("decimal(38,0)").alias("views"),
        F.sum("dailyViewsGrow").alias("dailyViewsGrow"),
    )


def reconcile_layers(snapshots: DataFrame, bronze: DataFrame, items: DataFrame, silver: DataFrame, kinds: DataFrame) -> DataFrame:
    """What each kind has in each layer on each snapshot day, and how many phrases lack a file of it.

    ``snapshots`` and ``bronze`` list files (kind, phrase, dateRead, file_name), ``items`` has the number
    of items of each file (kind, file_name, n), ``silver`` the rows of each kind and day (kind,
    dateRead, silver_rows). A day on which any kind landed has a row for every kind.
    """
    day = ["kind", "dateRead"]

    def layer(files: DataFrame, name: str) -> DataFrame:
        counted = files.select(*day, "file_name").distinct().join(items, ["kind", "file_name"], "left")
        return counted.groupBy(*day).agg(F.count("*").alias(f"{name}_files"), F.sum("n").alias(f"{name}_items"))

    captured = snapshots.select("phrase", *day).distinct()
    phrases = captured.groupBy("dateRead").agg(F.count_distinct("phrase").alias("phrases"))
    own = captured.groupBy(*day).agg(F.count("*").alias("own_phrases"))
    # There are a handful of kinds, so this is one small row for each kind and day.
    grid = phrases.crossJoin(F.broadcast(kinds))
    joined = grid
    for counts in (own, layer(snapshots, "landed"), layer(bronze, "bronze"), silver):
        joined = joined.join(counts, day, "left")
    names = ["landed_files", "landed_items", "bronze_files", "bronze_items", "silver_rows"]
    return joined.select(
        *day, *(F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in names), (F.col("phrases") - F.coalesce("own_phrases", F.lit(0))).alias("missing_phrases")
    )


def growth_sources(channels: DataFrame, videos: DataFrame) -> DataFrame:
    """How much of each channel's growth came from videos published since its first day, and from older ones.

    ``channels`` is the silver counter history and ``videos`` are bronze video items with ``dateRead``. A
    channel needs two days with a readable count. A video counts with its newest readable views up to the
    channel's last day. Counters of a channel and of its videos needn't agree, so the views of older videos
    can come out negative. The share is null for a channel that gained nothing.
    """
    wide, item = "decimal(38,0)", F.col("item")
    daily = daily_views(channels).where("channelId is not null and views is not null")
    span = daily.groupBy("channelId").agg(
        F.min("dateRead").alias("first_date"),
        F.max("dateRead").alias("last_date"),
        (F.max_by("views", "dateRead").cast("decimal(20,0)") - F.min_by("views", "dateRead").cast("decimal(20,0)")).cast(wide).alias("gained"),
    ).where("first_date < last_date")
    seen = videos.where(item.id.isNotNull() & item.snippet.channelId.isNotNull()).groupBy(
        item.snippet.channelId.alias("channelId"), item.id.alias("videoId"), "dateRead"
    ).agg(F.max(cast_counter(item.statistics.viewCount)).alias("views"), F.min(parse_timestamp(item.snippet.publishedAt)).alias("published"))
    readable = F.when(F.col("views").isNotNull() & (F.col("dateRead") <= F.col("last_date")), F.col("dateRead"))
    latest = seen.join(span.select("channelId", "first_date", "last_date"), "channelId").groupBy("channelId", "videoId", "first_date").agg(
        F.max_by("views", readable).alias("views"), F.to_date(F.min("published")).alias("published")
    )
    new = latest.where("published > first_date").groupBy("channelId").agg(
        F.count("views").alias("n_new"), F.sum(F.col("views").cast("decimal(20,0)")).cast(wide).alias("new_views")
    )
    counted = span.join(new, "channelId", "left").fillna({"n_new": 0}).withColumn("new_views", F.coalesce("new_views", F.lit(0).cast(wide)))
    share = F.when(F.col("gained") > 0, F.col("new_views").cast("double") / F.col("gained").cast("double"))
    return counted.select(
        "channelId", "first_date", "last_date", "gained", "n_new", "new_views",
        (F.col("gained") - F.col("new_views")).cast(wide).alias("older_views"), share.alias("new_share"),
    )


def phrase_yield(files: DataFrame, hits: DataFrame) -> DataFrame:
    """What each search phrase finds that others don't, to tell which phrases are worth their requests.

    ``files`` are the search files (``phrase, dateRead``) and ``hits`` the channels found in them (``phrase,
    dateRead, channelId``). ``n_first`` counts the channels that a phrase found on an earlier day than all
    others did; ``last_new`` is the last day on which it found one that nothing had found before that day.
    """
    found = hits.where("channelId is not null").groupBy("phrase", "channelId").agg(F.min("dateRead").alias("since"))
    finders = found.groupBy("channelId", "since").agg(F.count("*").alias("n")).groupBy("channelId").agg(
        F.min("since").alias("first"), F.min_by("n", "since").alias("firsts"), F.sum("n").alias("phrases")
    )
    new = F.col("since") == F.col("first")
    channels = found.join(finders, "channelId").groupBy("phrase").agg(
        F.count("*").alias("n_channels"),
        F.count_if(F.col("phrases") == 1).alias("n_exclusive"),
        F.count_if(new & (F.col("firsts") == 1)).alias("n_first"),
        F.max(F.when(new, F.col("since"))).alias("last_new"),
    )
    searches = files.groupBy("phrase").agg(F.count("*").alias("n_searches"), F.max("dateRead").alias("last_search"))
    return searches.join(channels, "phrase", "left").fillna(0, ["n_channels", "n_exclusive", "n_first"]).select(
        "phrase", "n_searches", "last_search", "n_channels", "n_exclusive", "n_first", "last_new"
    )


def popularity_history(channels: DataFrame, search: DataFrame) -> DataFrame:
    """Every channel's counters, title and rank by views as they stood on each snapshot day.

    ``channels`` and ``search`` are the silver histories. A channel keeps its last counters and its last
    title on days without new ones. Each change is repeated for the snapshot days until the next one, so the
    histories are never joined by ranges of days. Of several values on one day the greatest counts.
    """
    counters = ["viewCount", "subscriberCount", "videoCount"]
    captured = channels.where("channelId is not null").groupBy("channelId", "dateRead").agg(*(F.max(c).alias(c) for c in counters))
    captured = captured.select("channelId", "dateRead", F.struct(F.col("dateRead").alias("counters_date"), *counters).alias("counts"))
    titles = search.where("channelId is not null and channelTitle is not null").groupBy("channelId", "dateRead").agg(F.max("channelTitle").alias("title"))
    changes = captured.join(titles, ["channelId", "dateRead"], "full")
    # One row for each calendar day, so a single task can number them.
    numbered = changes.groupBy("dateRead").agg(F.max(F.col("counts").isNotNull()).alias("snapshot")).withColumns(
        {"day": F.row_number().over(Window.orderBy("dateRead")), "last": F.count("*").over(Window.partitionBy())}
    )
    history = Window.partitionBy("channelId").orderBy("day")
    standing = changes.join(numbered.select("dateRead", "day", "last"), "dateRead").select(
        "channelId", "day", F.coalesce(F.lead("day").over(history) - 1, "last").alias("until"),
        F.last("counts", True).over(history).alias("counts"), F.last("title", True).over(history).alias("channelTitle"),
    ).where("counts is not null")
    days = standing.withColumn("day", F.explode(F.sequence(F.col("day").cast("long"), F.col("until").cast("long"))))
    known = days.join(numbered.where("snapshot").select("day", "dateRead"), "day").select("dateRead", "channelId", "channelTitle", "counts.*")
    return ranked(known, ["dateRead"], "viewCount").select("dateRead", "channelId", "channelTitle", "counters_date", *counters, "rank")


def video_factors(videos: DataFrame) -> DataFrame:
    """The tags, categories, weekday and hour of publication of each video: ``factor, value, channelId, videoId, ratio``.

    ``videos`` are bronze video items with ``dateRead``. Videos count with their ratio of
    :func:`video_ratios` and with what their newest day says; those without a ratio are left out. Tags are
    compared in lower case without spaces around them. Weekdays go from 1 (Monday) to 7.
    """
    item, video = F.col("item"), ["channelId", "videoId"]
    ratios = video_ratios(videos).where("ratio is not null").select(*video, "dateRead", "ratio")
    latest = videos.select(
        item.snippet.channelId.alias("channelId"), item.id.alias("videoId"), "dateRead",
        item.snippet.tags.alias("tags"), cast_counter(item.snippet.categoryId, "int").cast("string").alias("category"),
        parse_timestamp(item.snippet.publishedAt).alias("published"),
    ).join(ratios, [*video, "dateRead"])

    def factor(name: str, value: Column) -> Column:
        return F.struct(F.lit(name).alias("factor"), value.alias("value"))

    def listed(rows: DataFrame, *factors: Column) -> DataFrame:
        return rows.select(*video, "ratio", F.explode(F.concat(*factors)).alias("f")).select("f.*", *video, "ratio")

    tags = F.transform(F.coalesce("tags", F.array().cast("array<string>")), lambda tag: factor("tag", F.trim(F.lower(tag))))
    published = latest.groupBy(*video, "ratio").agg(F.min("published").alias("published"))
    weekday, hour = (F.weekday("published") + 1).cast("string"), F.hour("published").cast("string")
    return union_by_name(
        listed(latest, tags, F.array(factor("category", F.col("category")))),
        listed(published, F.array(factor("weekday", weekday), factor("hour", hour))),
    ).where("value != ''").distinct()


def success_factors(factors: DataFrame) -> DataFrame:
    """How the videos of each factor and value do against their channel's usual.

    ``factors`` comes from :func:`video_factors`. It is read several times, so store it first.
    """
    key = ["factor", "value"]
    spread = factors.groupBy(*key, "channelId").agg(F.count("*").alias("n")).groupBy(*key).agg(F.sum("n").alias("n_videos"), F.count("*").alias("n_channels"))
    return spread.join(exact_median(factors, key, "ratio"), key).select(*key, "n_videos", "n_channels", F.col("median").alias("median_ratio"))


def leaf_fields(schema: T.StructType, parent: str = "") -> dict[str, T.DataType]:
    """The dotted name and type of each field that isn't itself a struct, at any depth."""
    fields = {}
    for field in schema.fields:
        inner = isinstance(field.dataType, T.StructType)
        fields |= leaf_fields(field.dataType, f"{parent}{field.name}.") if inner else {f"{parent}{field.name}": field.dataType}
    return fields


def field_profile(rows: DataFrame) -> DataFrame:
    """How often each field of ``item`` is filled, how many values it takes, and since when.

    ``rows`` has ``file_name, position, item, dateRead``; rows of one position in a file are copies and count
    once. Each field has a row, even if nothing fills it. Empty texts and arrays are filled, and also counted
    in ``n_empty``.
    """
    fields = leaf_fields(rows.schema["item"].dataType)

    def at(name: str) -> Column:
        column = F.col("item")
        for part in name.split("."):
            column = column.getField(part)
        return column

    def state(name: str, dtype: T.DataType) -> Column:
        size = F.size(at(name)) if isinstance(dtype, T.ArrayType) else F.length(at(name)) if isinstance(dtype, T.StringType) else F.lit(1)
        return F.when(at(name).isNull(), "-").when(size == 0, "0").otherwise("1")

    def text(name: str, dtype: T.DataType) -> Column:
        whole = F.to_json(at(name), {"ignoreNullFields": "false"}) if isinstance(dtype, (T.ArrayType, T.MapType)) else at(name).cast("string")
        # A long value is told apart by its digest, which is longer than any text kept as it is.
        return F.when(F.length(whole) < 64, whole).otherwise(F.sha2(whole, 256))

    # Which fields an item fills is one short text, and there are few different ones a day.
    states = rows.select("file_name", "position", "dateRead", F.concat(*(state(*f) for f in fields.items())).alias("states"))
    states = states.dropDuplicates(["file_name", "position"]).groupBy("dateRead", "states").agg(F.count("*").alias("n"))
    names = F.array(*map(F.lit, fields))
    filled = states.select("dateRead", "n", F.explode(F.arrays_zip(names.alias("field"), F.split("states", "").alias("state"))).alias("f"))
    known = F.col("f.state") != "-"
    filled = filled.groupBy("f.field").agg(
        F.sum("n").alias("n_items"),
        F.sum(F.when(known, F.col("n"))).alias("n_filled"),
        F.sum(F.when(F.col("f.state") == "0", F.col("n"))).alias("n_empty"),
        F.min(F.when(known, F.col("dateRead"))).alias("first_filled"),
        F.max(F.when(known, F.col("dateRead"))).alias("last_filled"),
    )
    values = rows.select(F.explode(F.array(*(F.struct(F.lit(name).alias("field"), text(name, dtype).alias("value")) for name, dtype in fields.items()))).alias("v"))
    distinct = values.select("v.*").where("value is not null").distinct().groupBy("field").agg(F.count("*").alias("n_distinct"))
    every = rows.sparkSession.createDataFrame([(name,) for name in fields], "field string")
    counts = ["n_items", "n_filled", "n_empty", "n_distinct"]
    return every.join(filled, "field", "left").join(distinct, "field", "left").fillna(0, counts).select("field", *counts, "first_filled", "last_filled")
