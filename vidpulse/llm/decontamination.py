"""Find documents that hold benchmark items, word for word or with other numbers and names.

Numbers, names and units become placeholders, so a question keeps its template when it is asked
again with other values. Documents are cut into fixed blocks of template words and joined by hash
with every run of as many words in the benchmark. Everything is DataFrame work.

A capitalised word that opens a text, sentence or line may be a name or not, so it is looked up both
ways. It counts as an ordinary word if the benchmark also writes it in lower case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.common import stored

NUMBER = r"\d+(?:[.,:/]\d+)*"
#: A capitalised word inside a sentence.
NAME = r"(?=\p{Lu})(?<=[\p{Ll},;]\x20)\p{Lu}\p{Ll}+"
#: Any other capitalised word, as at the start of a text, sentence or line.
OPENING = r"(?<![\p{L}\p{N}\x02])(?<!\d\x20)(\p{Lu}\p{Ll}+)"
#: Common units; they only count after a number.
UNITS = "kg|g|mg|km|m|cm|mm|mi|miles?|ft|feet|inch(?:es)?|lbs?|l|ml|litres?|liters?|s|sec|seconds?|min|minutes?|h|hours?|days?|weeks?|months?|years?|dollars?|euros?|usd|eur|percent|kwh?|kmh|mph"
#: What stands between words.
BETWEEN = r"[\s\p{Punct}]+"
#: The same, without the marks inside a number.
BETWEEN_VALUES = r"(?:(?!(?<=\d)[.,:/]\d)[\s\p{Punct}])+"
#: Placeholders: single characters that do not occur in ordinary text.
NUMBER_SLOT, NAME_SLOT, UNIT_SLOT = "\u0001", "\u0002", "\u0003"
SLOTS = f"[{NUMBER_SLOT}{NAME_SLOT}{UNIT_SLOT}]"
#: Stands before an opening word.
OPENS = "\u0004"
#: Words that an item must have to be told from everyday text, and must share to match with other values.
LEAST_WORDS = 5


def template(text: Column) -> Column:
    """A text in lower case, without punctuation and with placeholders; a space ends each word."""
    slots = F.regexp_replace(F.regexp_replace(text, NAME, NAME_SLOT), OPENING, f"{OPENS}$1")
    plain = F.lower(F.regexp_replace(slots, NUMBER, NUMBER_SLOT))
    plain = F.regexp_replace(plain, f"{NUMBER_SLOT}(\\x20?)(?:{UNITS})(?![\\p{{L}}\\p{{N}}])", f"{NUMBER_SLOT}$1{UNIT_SLOT}")
    return F.ltrim(F.regexp_replace(F.concat(plain, F.lit(" ")), BETWEEN, " "))


def wording(text: Column) -> Column:
    """The same words as in the template, with their values."""
    return F.ltrim(F.regexp_replace(F.concat(F.lower(text), F.lit(" ")), BETWEEN_VALUES, " "))


def words_of(template: Column) -> Column:
    return F.split(F.rtrim(template), " ")


def _hashes(run: Column) -> Column:
    """Hashes of a run of template words: with its opening words as they are, and as names."""
    plain, named = F.translate(run, OPENS, ""), F.regexp_replace(run, f"{OPENS}\\p{{L}}+", NAME_SLOT)
    return F.when(F.contains(run, F.lit(OPENS)), F.array(F.xxhash64(plain), F.xxhash64(named))).otherwise(F.array(F.xxhash64(run)))


def _told_apart(texts: DataFrame, key: str, ordinary: DataFrame) -> DataFrame:
    """Add ``slots``: the template ``words`` with opening words as placeholders if they are names."""
    opening = texts.select(key, F.explode(F.array_distinct(F.filter("words", lambda word: word.startswith(OPENS)))).alias("opening"))
    known = opening.join(ordinary, "opening").groupBy(key).agg(F.collect_set("opening").alias("known"))
    texts = texts.join(known, key, "left").withColumn("known", F.coalesce("known", F.array().cast("array<string>")))
    is_name = lambda word: word.startswith(OPENS) & ~F.array_contains("known", word)
    slots = F.transform("words", lambda word: F.when(is_name(word), F.lit(NAME_SLOT)).otherwise(F.translate(word, OPENS, "")))
    return texts.select(key, F.transform("words", lambda word: F.translate(word, OPENS, "")).alias("words"), slots.alias("slots"), "values")


def _forms(word: Column) -> Column:
    """A template word as it is and, if it is an opening word, also as a name."""
    return F.when(word.startswith(OPENS), F.array(F.translate(word, OPENS, ""), F.lit(NAME_SLOT))).otherwise(F.array(word))


def _short_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Where documents may hold an item that is too short for blocks: ``doc_id, item_id, at, item_at, n, telling``.

    Each item is looked up by the one of its words that the fewest documents hold. An item is ``telling`` if
    it has :data:`LEAST_WORDS` words, not all of them placeholders, and two of its words are uncommon.
    """
    places = items.select("item_id", F.size("words").alias("n"), F.posexplode("words").alias("place", "written"))
    forms = places.select("*", F.posexplode(_forms(F.col("written"))).alias("form", "word"))
    words = words_of(template(F.col("text")))
    in_docs = docs.select("doc_id", F.explode(F.array_distinct(F.flatten(F.transform(words, _forms)))).alias("word"))
    known = stored(in_docs.join(forms.select("word").distinct(), "word").groupBy("word").agg(F.count("*").alias("docs")), "short-item-words")
    often = F.greatest(F.lit(20), F.ceil(docs.count() * F.lit(0.05)))
    rated = forms.join(known, "word", "left").withColumn("docs", F.coalesce("docs", F.lit(0)))
    slot = F.col("written").rlike(SLOTS)
    rated = rated.groupBy("item_id", "n", "place").agg(
        F.sum("docs").alias("docs"), F.collect_set("word").alias("forms"), F.max(slot).alias("slot"),
        F.max((F.col("form") == 0) & (slot | (F.col("docs") <= often))).alias("uncommon"),
    )
    chosen = rated.groupBy("item_id", "n").agg(
        ((F.col("n") >= LEAST_WORDS) & (F.count_if("uncommon") >= 2) & ~F.every("slot")).alias("telling"),
        F.min(F.struct("docs", "place", "forms")).alias("rarest"),
    ).select("item_id", "n", "telling", "rarest.place", F.explode("rarest.forms").alias("word"))
    spoken = docs.select("doc_id", F.posexplode(words).alias("at", "written")).select("doc_id", "at", F.explode(_forms(F.col("written"))).alias("word"))
    return spoken.join(chosen, "word").select("doc_id", "item_id", (F.col("at") - F.col("place")).alias("at"), F.lit(0).alias("item_at"), "n", "telling").where("at >= 0")


def contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Pairs of a document and a benchmark item whose templates share a window.

    ``docs(doc_id, text)`` and ``benchmark(item_id, text)`` match where ``window`` consecutive
    template words are equal and so are their values. Other values match too if at least half of
    the words, and five of them, are equal and no placeholders, and if each value of the item was
    replaced by one value in all windows that the two share in the same alignment. For an item
    shorter than a window, all its words are the window. Returns ``doc_id, item_id, at`` (the first shared
    template word of the document, from 0), ``same_values``, whether the values are unchanged somewhere,
    and ``telling``. Items such as "The" are found too, but anyone may write them: an item shorter than a
    window is only telling if it has five words, two of them in at most 20 documents or a twentieth of
    all. Null and empty texts match nothing.
    """
    block = (window + 1) // 2
    # Units are exchanged freely, so they are no values.
    values = words_of(F.regexp_replace(wording(F.col("text")), f"(\\d\\x20?)(?:{UNITS})(?![\\p{{L}}\\p{{N}}])", f"$1{UNIT_SLOT}")).alias("values")
    words = words_of(template(F.col("text"))).alias("words")
    every = stored(benchmark.select("item_id", words, values, wording(F.col("text")).alias("wording")).where("wording != ''").drop("wording"), "benchmark-templates")
    ordinary = every.select(F.explode("words").alias("word")).where(~F.col("word").rlike(f"{SLOTS}|{OPENS}")).distinct()
    ordinary = stored(ordinary.select(F.concat(F.lit(OPENS), "word").alias("opening")), "ordinary-words")
    short = every.where(F.size("words") < window)
    runs = every.where(F.size("words") >= window).select("item_id", "words", F.explode(F.sequence(F.lit(0), F.size("words") - block)).alias("item_at"))
    run = F.concat(F.array_join(F.slice("words", F.col("item_at") + 1, block), " "), F.lit(" "))
    runs = stored(runs.select("item_id", "item_at", F.explode(_hashes(run)).alias("hash")), "benchmark-runs")

    # One pass over the template cuts it into blocks, without an array of its words.
    cut = F.regexp_extract_all(template(F.col("text")), F.lit(f"(?:[^ ]+ ){{{block}}}"), F.lit(0))
    blocks = docs.select("doc_id", F.posexplode(cut).alias("k", "block")).select("doc_id", "k", F.explode(_hashes(F.col("block"))).alias("hash"))
    met = stored(blocks.join(runs, "hash").select("doc_id", (F.col("k") * block).alias("doc_at"), "item_id", "item_at"), "met-blocks")

    # A block may stand anywhere in a shared window, so each place of it is tried.
    tried = met.select("doc_id", "item_id", F.explode(F.sequence(F.lit(0), F.lit(window - block))).alias("back"), "doc_at", "item_at")
    tried = tried.select("doc_id", "item_id", (F.col("doc_at") - F.col("back")).alias("at"), (F.col("item_at") - F.col("back")).alias("item_at"), F.lit(window).alias("n"), F.lit(True).alias("telling"))
    tried = tried.where("at >= 0 and item_at >= 0").distinct()
    if not short.isEmpty():
        tried = stored(tried.unionByName(_short_items(docs, short).distinct()), "tried-windows")

    texts = docs.join(tried.select("doc_id").distinct(), "doc_id", "left_semi")
    texts = _told_apart(stored(texts.select("doc_id", words, values), "met-texts"), "doc_id", ordinary)
    items = _told_apart(every, "item_id", ordinary).select("item_id", *(F.col(c).alias(f"item_{c}") for c in ("words", "slots", "values")))
    items = stored(items, "told-items")
    # Only windows of a document travel on, not its whole text for each of them.
    part = lambda name, at: F.slice(name, F.col(at) + 1, F.col("n")).alias(name)
    found = tried.join(texts, "doc_id").select("doc_id", "item_id", "at", "item_at", "n", "telling", *(part(c, "at") for c in ("words", "slots", "values"))).where(F.size("words") == F.col("n"))
    found = found.join(items, "item_id").select("doc_id", "item_id", "at", "item_at", "n", "telling", "words", "slots", "values", *(part(f"item_{c}", "item_at") for c in ("words", "slots", "values")))
    found = found.where("words = item_words or slots = item_slots").drop("words", "slots")
    found = stored(found, "shared-windows")

    each = F.arrays_zip("item_words", "item_slots", "item_values", "values")
    literal = F.size(F.filter(each, lambda word: ~word["item_words"].rlike(SLOTS) & (word["item_values"] == word["values"])))
    replaced = F.transform(F.filter(each, lambda word: word["item_slots"].rlike(SLOTS)), lambda word: F.struct(word["item_values"].alias("old"), word["values"].alias("new")))
    found = found.select("doc_id", "item_id", "at", (F.col("at") - F.col("item_at")).alias("shift"), (F.col("values") == F.col("item_values")).alias("same"), ((2 * literal >= F.col("n")) & (literal >= LEAST_WORDS)).alias("told"), replaced.alias("replaced"), "telling")
    aligned = found.groupBy("doc_id", "item_id", "shift").agg(
        F.min(F.when(F.col("same"), F.col("at"))).alias("copied"), F.min(F.when(F.col("told"), F.col("at"))).alias("asked_again"), F.array_distinct(F.flatten(F.collect_set("replaced"))).alias("replaced"),
        F.max("telling").alias("telling"),
    )
    consistent = F.size("replaced") == F.size(F.array_distinct(F.col("replaced")["old"]))
    every = aligned.select("doc_id", "item_id", F.least("copied", F.when(consistent, F.col("asked_again"))).alias("at"), F.col("copied").isNotNull().alias("same"), "telling").where("at is not null")
    return every.groupBy("doc_id", "item_id").agg(F.min("at").alias("at"), F.max("same").alias("same_values"), F.max("telling").alias("telling"))
