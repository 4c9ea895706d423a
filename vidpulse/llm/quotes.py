"""Rebuild conversations from messages that quote each other, as mail threads do.

Quoted lines are found by their marks, matched by hash with the messages that wrote them, and
removed. What is left are replies in order, each tied to the message it answers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.llm.common import stored

#: Quote marks before a line, one for each level.
MARKS = r"^((?:\x20?>)+)"
#: Lines that mail programs put above a quote, in four languages.
ATTRIBUTION = r"^(?:On|Le|Am|El)\b.*(?:wrote|écrit|schrieb|escribió)\x20?:\s*$"


def _level(line: Column | str) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 1), r"\x20", ""))


def _body(line: Column | str) -> Column:
    """A line without quote marks; case and spacing do not matter."""
    return F.lower(F.trim(F.regexp_replace(F.regexp_replace(line, MARKS, ""), r"\s+", " ")))


def _originals(quoted: DataFrame, written: DataFrame) -> DataFrame:
    """The message that holds most of each quote, the latest on a tie, as ``best(n, parent)``.

    ``quoted`` has the lines of each quote that an earlier message wrote, and by how many messages.
    The writers of a quote's rarest line are tried first. Writers of its other lines only follow
    where those could hold as much, so common lines are rarely looked up.
    """
    quote = ["conv_id", "turn", "level"]
    order = Window.partitionBy(*quote).orderBy("writers", "passage")
    ranked = quoted.withColumn("place", F.row_number().over(order)).withColumn("left", F.sum("n").over(order.rowsBetween(0, Window.unboundedFollowing)))
    ranked = stored(ranked, "quoted-lines")
    writers = written.withColumnRenamed("turn", "parent")

    def best(lines: DataFrame) -> DataFrame:
        tried = lines.join(writers, ["conv_id", "passage"]).where("parent < turn").select(*quote, "parent").distinct()
        held = tried.join(ranked.select(*quote, "passage", "n"), quote).join(writers, ["conv_id", "parent", "passage"])
        held = held.groupBy(*quote, "parent").agg(F.sum("n").alias("n"))
        return held.groupBy(*quote).agg(F.max(F.struct("n", "parent")).alias("best"))

    first = stored(best(ranked.where("place = 1")), "first-originals")
    others = ranked.where("place > 1").join(first, quote).where(F.col("left") >= F.col("best.n")).select(ranked.columns)
    return first.union(best(others)).groupBy(*quote).agg(F.max("best").alias("best"))


def link_replies(messages: DataFrame) -> DataFrame:
    """Tie each of ``messages(conv_id, turn, text)`` to the message it quotes.

    The outermost quote level whose original is there names the parent: of the conversation's
    earlier messages, the one that wrote most of the quoted lines, the latest on a tie. Case and
    spacing of lines do not matter. Returns the columns of ``messages`` without the quoted lines
    that an earlier message wrote, and without the attribution lines right above them, in ``text``.
    Other marked lines stay, since they may be the only copy. Adds ``parent`` (its turn, null if
    nothing is quoted or no original is there), ``thread`` (the turn that began the chain of
    replies) and ``depth`` (replies since then). Ordered by ``conv_id, thread, turn``, every message
    follows what it answers. Null texts stay null; rows with the same conversation and turn count
    as one message.
    """
    messages = messages.drop("parent", "thread", "depth")
    lines = messages.select("conv_id", "turn", F.explode(F.split("text", r"\r?\n")).alias("line"))
    lines = lines.select("conv_id", "turn", _level("line").alias("level"), _body("line").alias("body")).where("body != ''")
    lines = lines.groupBy("conv_id", "turn", "level", F.xxhash64("body").alias("passage")).agg(F.count("*").alias("n"))
    lines = stored(lines, "message-lines")
    written = lines.where("level = 0").select("conv_id", "turn", "passage")
    known = written.groupBy("conv_id", "passage").agg(F.min("turn").alias("first"), F.count("*").alias("writers"))
    quoted = lines.where("level > 0").join(known, ["conv_id", "passage"]).where("first < turn").drop("first")
    quoted = stored(quoted, "known-quotes")
    answers = _originals(quoted, written).groupBy("conv_id", "turn").agg(F.min(F.struct("level", "best.parent")).getField("parent").alias("parent"))
    answers = stored(answers, "replies")

    # Each round doubles the distance that is known, so long threads need few rounds.
    chains = stored(answers.select("conv_id", "turn", F.col("parent").alias("thread"), F.lit(1).cast("long").alias("depth")), "threads")
    reached = None
    while reached != (reached := chains.agg(F.sum("depth")).first()[0]):
        above = chains.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("__top"), F.col("depth").alias("__more"))
        joined = chains.join(above, ["conv_id", "thread"], "left")
        chains = joined.select("conv_id", "turn", F.coalesce("__top", "thread").alias("thread"), (F.col("depth") + F.coalesce("__more", F.lit(0))).alias("depth"))
        chains = stored(chains, "threads")

    # Blank marked lines belong to the quote of their level.
    gone = quoted.groupBy("conv_id", "turn").agg(F.collect_set("passage").alias("__passages"), F.collect_set("level").alias("__levels"))

    def repeated(line: Column) -> Column:
        body = _body(line)
        return line.rlike(MARKS) & F.when(body == "", F.array_contains("__levels", _level(line))).otherwise(F.array_contains("__passages", F.xxhash64(body)))

    every = F.split("text", r"\r?\n")

    def belongs_to_quote(line: Column, at: Column) -> Column:
        after = F.coalesce(F.get(every, at + 1), F.lit(""))
        after = F.when(F.trim(after) == "", F.coalesce(F.get(every, at + 2), F.lit(""))).otherwise(after)
        return repeated(line) | (line.rlike(ATTRIBUTION) & repeated(after))

    own = F.array_join(F.filter(every, lambda line, at: ~belongs_to_quote(line, at)), "\n")
    # Blank lines around a removed quote go with it; indents stay.
    own = F.regexp_replace(F.regexp_replace(own, r"\A(?:[^\S\n]*\n)+", ""), r"\s+\z", "")
    own = F.when(F.col("__levels").isNull(), F.col("text")).otherwise(own)
    linked = messages.join(answers, ["conv_id", "turn"], "left").join(gone, ["conv_id", "turn"], "left").join(chains, ["conv_id", "turn"], "left")
    cleaned = linked.withColumn("text", own)
    return cleaned.select(*messages.columns, "parent", F.coalesce("thread", "turn").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth"))
