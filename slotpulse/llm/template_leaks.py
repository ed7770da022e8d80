"""Find benchmark items in documents, also with other numbers, names or units.

Texts become templates: numbers, names and units turn into typed placeholders,
other words are lower-cased and punctuation goes. A name is a capitalised word
within a sentence. One that starts a sentence may be a name or not, so windows
with such words are compared in both forms, as words and as names. Every window of five template words of every document is
hash-joined to the windows of the benchmark. An item leaks into a document that
holds at least 80 % of the item's windows.

Placeholders alone would also match unrelated texts, so fillers must be
consistent: where an item uses one value several times, the document's copy
must use one value there as well, as far as its windows match in one alignment.
Windows with fewer than three plain words are
not used. Everything runs as DataFrame expressions.

Items without a usable window, such as short questions and equations, are found
where a document holds all their words, numbers and mathematical signs in order;
each counts as one window.

Null texts hold nothing, and items without words are never reported. Rows that repeat an id count as one document, rows
with a null id are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotpulse.llm.common import staged

WINDOW = 5
PLAIN_WORDS = 3
MAX_BROADCAST_WINDOWS = 200_000
TOKENS = r"[\p{L}\p{M}]+|\d+(?:[.,]\d+)*|[\p{Sm}*/^%-]"
UNITS = "kg|g|mg|lb|lbs|oz|km|m|cm|mm|mi|miles?|ft|feet|in|inch(?:es)?|l|ml|litres?|liters?|s|sec|seconds?|min|minutes?|h|hours?|days?|weeks?|months?|years?|eur|usd|euros?|dollars?|cents?|percent"


def template_words(texts: DataFrame, values: bool = False) -> DataFrame:
    """Replace the column ``text`` by ``words``: ``~n`` for names, ``~d`` for numbers, ``~u`` for units, else the word.

    A capitalised word that starts a sentence becomes ``~s`` and the word. With ``values`` the placeholders carry what they stand for.
    """
    text = F.regexp_replace("text", "[~_]", " ")
    text = F.regexp_replace(text, r"\p{Lu}(?<=[^\s.!?:;]\s\p{Lu})[\p{L}\p{M}]+", f" ~n{'$0' if values else ''} ")
    text = F.regexp_replace(text, r"\p{Lu}(?<![\p{L}\p{M}\d]\p{Lu})[\p{L}\p{M}]+", " ~s$0 ")
    if values:
        text = F.regexp_replace(text, r"(?<=\d)[.,](?=\d)", "_")
        text = F.regexp_replace(text, r"\d[\d_]*", " ~d$0 ")
    else:
        text = F.regexp_replace(text, r"\d+(?:[.,]\d+)*", " ~d ")
    typed = texts.withColumn("text", F.lower(text))
    unit = F.regexp_replace("text", rf"(~d[\d_]*)\s+({UNITS})(?![\p{{L}}\p{{M}}])", f"$1 ~u{'$2' if values else ''} ")
    typed = typed.withColumn("text", F.when(F.contains("text", F.lit("~d")), unit).otherwise(F.col("text")))
    return typed.withColumn("words", F.filter(F.split("text", r"[^\p{L}\p{M}\d~_]+"), lambda w: w != "")).drop("text")


def _windows(words: DataFrame, name: str, each, join) -> DataFrame:
    """Add ``join`` over ``each`` word of every window of five words, from windows of one, two and four.

    Every step is a column of its own, because an expression used twice within one would be evaluated twice.
    """

    def after(values: str, n: int) -> Column:
        return F.slice(values, n + 1, F.greatest(F.size(values) - n, F.lit(0)))

    steps = words.withColumn("one", F.transform("words", each))
    steps = steps.withColumn("two", F.zip_with("one", after("one", 1), join))
    steps = steps.withColumn("four", F.zip_with("two", after("two", 2), join))
    five = F.slice(F.zip_with("four", after("one", 4), join), 1, F.greatest(F.size("one") - (WINDOW - 1), F.lit(0)))
    return steps.withColumn(name, five).drop("one", "two", "four")


def _hashes(words: DataFrame) -> DataFrame:
    """Add ``windows``, and ``named`` with words that start a sentence taken as names, null where that changes nothing."""
    both = _windows(words, "windows", lambda w: F.xxhash64(F.replace(w, F.lit("~s"), F.lit(""))), lambda a, b: F.xxhash64(a, b))
    both = _windows(both, "named", lambda w: F.xxhash64(F.when(w.startswith("~s"), "~n").otherwise(w)), lambda a, b: F.xxhash64(a, b))
    return both.withColumn("named", F.zip_with("windows", "named", lambda a, b: F.when(a != b, b)))


def _fillers(texts: DataFrame, place: str, value: str) -> DataFrame:
    """What stands for each placeholder, and whether it is ``sure`` to be one: a word that starts a sentence counts as a name."""
    others = [c for c in texts.columns if c != "text"]
    found = template_words(texts, values=True).select(*others, F.posexplode_outer("words").alias(place, value)).where(F.col(value).startswith("~"))
    return found.withColumn("sure", ~F.col(value).startswith("~s")).withColumn(value, F.regexp_replace(value, "^~s", "~n"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text", coverage: float = 0.8) -> DataFrame:
    """``id_column, item_column, matched_windows, item_windows`` for each item that leaks into a document."""
    items = benchmark.where(F.col(item_column).isNotNull()).select(F.col(item_column).alias("item"), F.col(item_text_column).alias("text"))
    counted = _windows(_hashes(template_words(items)), "plain", lambda w: F.when(w.rlike("^~[^s]"), 0).otherwise(1), lambda a, b: a + b)
    placed = counted.select("item", F.posexplode(F.arrays_zip("windows", "named", "plain")).alias("place", "found")).where(F.col("found.plain") >= PLAIN_WORDS)
    forms = placed.select("item", "place", F.explode(F.array("found.windows", "found.named")).alias("window")).where("window IS NOT NULL")
    windows = staged(forms.distinct(), "item-windows")
    lookup = F.broadcast(windows) if windows.count() <= MAX_BROADCAST_WINDOWS else windows

    texts = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    # The outer form keeps the optimizer from computing every window twice, to filter empty arrays first.
    met = _hashes(template_words(texts)).select("doc", F.size("windows").alias("n"), F.posexplode_outer(F.concat("windows", "named")).alias("at", "window")).join(lookup, "window")
    hits = staged(met.select("doc", "item", "place", (F.col("at") % F.col("n") - F.col("place")).alias("shift")), "window-hits")
    totals = windows.groupBy("item").agg(F.countDistinct("place").alias("item_windows"))

    def covered(hits: DataFrame) -> DataFrame:
        found = hits.groupBy("doc", "item").agg(F.countDistinct("place").alias("matched_windows"))
        return found.join(totals, "item").where(F.col("matched_windows") >= coverage * F.col("item_windows"))

    fillers = _fillers(items, "place", "value")
    # A word that only ever starts sentences need not be a name.
    several = fillers.groupBy("item", "value").agg(F.countDistinct("place").alias("n"), F.max("sure").alias("sure")).where("n > 1 AND sure").select("item", "value")
    fillers = staged(fillers.drop("sure").join(several, ["item", "value"]).distinct(), "item-fillers")
    leaks = covered(hits)
    if fillers.head(1):
        leaks = covered(hits.join(_inconsistent(texts, hits, staged(leaks, "candidates"), fillers), ["doc", "item", "shift"], "left_anti"))
    short = staged(_tokens(items.join(totals, "item", "left_anti")).select("item", F.size("tokens").alias("length"), F.xxhash64("tokens").alias("window")).where("length > 0"), "short-items")
    if short.head(1):
        leaks = leaks.unionByName(_verbatim(texts, short))
    return leaks.select(F.col("doc").alias(id_column), F.col("item").alias(item_column), "matched_windows", "item_windows")


def _tokens(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by its ``tokens``: words, numbers and mathematical signs."""
    return texts.withColumn("tokens", F.regexp_extract_all(F.lower("text"), F.lit(TOKENS), F.lit(0))).drop("text")


def _verbatim(texts: DataFrame, short: DataFrame) -> DataFrame:
    """Documents that hold all tokens of an item in order, by hashes of windows as long as the items."""

    def of_length(n: int) -> Column:
        starts = F.when(F.size("tokens") >= n, F.sequence(F.lit(1), F.size("tokens") - (n - 1))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(F.slice("tokens", i, n)))

    windows = F.concat(*[of_length(r.length) for r in short.select("length").distinct().collect()])
    lookup = F.broadcast(short) if short.count() <= MAX_BROADCAST_WINDOWS else short
    found = _tokens(texts).select("doc", F.explode_outer(windows).alias("window")).join(lookup, "window")
    return found.select("doc", "item", F.lit(1).cast("long").alias("matched_windows"), F.lit(1).cast("long").alias("item_windows")).distinct()


def _inconsistent(texts: DataFrame, hits: DataFrame, candidates: DataFrame, fillers: DataFrame) -> DataFrame:
    """Alignments (``doc, item, shift``) whose matched windows hold different values where the item repeats one."""
    matched = hits.join(candidates, ["doc", "item"], "left_semi").select("doc", "item", "shift", F.explode(F.sequence("place", F.col("place") + (WINDOW - 1))).alias("place"))
    wanted = matched.distinct().join(fillers, ["item", "place"]).select("doc", "item", "shift", "value", (F.col("place") + F.col("shift")).alias("at"))
    own = texts.join(candidates.select("doc").distinct(), "doc", "left_semi")
    values = wanted.join(_fillers(own, "at", "own"), ["doc", "at"]).where("left(own, 2) = left(value, 2)")
    return values.groupBy("doc", "item", "shift", "value").agg(F.countDistinct("own").alias("n")).where("n > 1").select("doc", "item", "shift").distinct()
