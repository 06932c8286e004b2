"""Benchmark questions inside documents, also with other numbers, names and units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.llm.columns import let, stage

NUMBER, NAME, UNIT = "\x01", "\x02", "\x03"
TOKEN = r"(?<![\p{L}\p{N}])\p{N}(?:[\p{N}.,]*\p{N})?|(?:(?<=[\p{L}\p{N},;]) (?=\p{Lu}))?[\p{L}\p{N}]++"
UNITS = ("mm cm m km in ft yd mi mg g kg t lb lbs oz ml cl l s sec min h hr hrs mph kmh kg/m w kw kwh v a hz khz mhz ghz kb mb gb tb "
         "percent meters metres kilometers kilometres miles feet inches grams kilograms pounds ounces liters litres gallons seconds minutes "
         "hours days weeks months years dollars cents euros degrees").split()
#: Windows of up to so many benchmark tokens are sent to every executor; more are joined by a shuffle.
BROADCAST_WINDOWS = 500_000


def template(text: Column, common: list[str]) -> Column:
    """The tokens of a text in lower case; numbers, names and units begin with the mark of their kind.

    A number is a run of digits with inner points and commas, a unit a known unit after a
    number, a name a capitalised word; one that begins a sentence is none if it is among the
    ``common`` words. The text is split once: a capitalised word inside a sentence keeps the
    space before it, so each token's kind shows in its first character.
    """
    def is_number(t: Column) -> Column:
        return t.between("0", ":") | ((t > "\x7f") & t.rlike(r"^\p{N}"))

    def judge(tokens: Column) -> Column:
        def one(t: Column, i: Column) -> Column:
            low = F.lower(t)
            plain = (F.when(is_number(t), F.concat(F.lit(NUMBER), t))
                     .when(t.isin(UNITS) & (i > 0) & is_number(F.get(tokens, i - 1)), F.concat(F.lit(UNIT), t)).otherwise(t))
            return (F.when(F.startswith(t, F.lit(" ")), F.concat(F.lit(NAME), F.substring(low, 2, 1_000_000)))
                    .when(t == low, plain)
                    .when((F.left(t, F.lit(1)) == F.left(low, F.lit(1))) | low.isin(common), low)
                    .otherwise(F.concat(F.lit(NAME), low)))
        return F.transform(tokens, one)

    return let(F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0)), judge)


def common_words(docs: DataFrame, items: DataFrame) -> list[str]:
    """Words of the items that both tables (``text``) mostly write in lower case inside sentences."""
    inner = lambda table: table.select(F.explode(F.array_distinct(F.regexp_extract_all(
        "text", F.lit(r"(?<=[\p{L}\p{N},;] )\p{L}++"), F.lit(0)))).alias("form")).withColumn("word", F.lower("form"))
    words = items.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}++"), F.lit(0)))).alias("word")).distinct()
    lower = F.when(F.col("form") == F.col("word"), 1).otherwise(-1)
    counted = inner(docs).union(inner(items)).join(F.broadcast(words), "word").groupBy("word").agg(F.sum(lower).alias("lead"))
    return [r.word for r in counted.where("lead > 0").select("word").collect()]


def windows(text: Column, size: int, common: list[str]) -> Column:
    """Hash and slot values of every window of ``size`` template tokens, in order.

    A slot counts for the hash by its kind only.
    """
    def over(tokens: Column) -> Column:
        is_slot = lambda t: t < "\x04"
        hashes = F.transform(tokens, lambda t: F.xxhash64(F.when(is_slot(t), F.left(t, F.lit(1))).otherwise(t)))
        values = F.transform(tokens, lambda t: F.when(is_slot(t), t).otherwise(""))
        return let(F.struct(hashes.alias("h"), values.alias("v")), lambda x: F.transform(
            F.slice(x["h"], 1, F.greatest(F.size(x["h"]) - size + 1, F.lit(0))), lambda h, i: F.struct(
                F.xxhash64(h, *(F.get(x["h"], i + k) for k in range(1, size))).alias("hash"),
                F.array_remove(F.slice(x["v"], i + 1, size), "").alias("slots"))))
    return let(template(text, common), over)


def find_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", window: int = 5, share: float = 0.8) -> DataFrame:
    """Which documents hold which benchmark items.

    An item is in a document if at least ``share`` of the windows of its template stand there
    and, where they stand, at least half of the tokens agree: words do, and slots that hold what
    most often replaces their value of the item. So a value that two slots share by chance may
    be replaced by two, but a table of numbers does not match any other. Returns one row per pair: ``id_col``, ``item_col``,
    ``coverage`` (0 to 1) and ``reworded`` (whether any slot value differs).
    Items shorter than ``window`` tokens, empty and NULL texts match nothing; repeated rows
    count once. Other columns are ignored.
    """
    common = common_words(docs.select(F.col(text_col).alias("text")), benchmark.select(F.col(item_text_col).alias("text")))
    items = benchmark.select(F.col(item_col).alias("item"), windows(F.col(item_text_col), window, common).alias("w")).where(F.size("w") > 0)
    items = stage(spark, items.select("item", F.size("w").alias("of"), F.posexplode("w").alias("item_at", "x"))
                  .select("item", "of", "item_at", "x.hash", F.col("x.slots").alias("item_slots")), "benchmark-windows")
    if items.count() <= BROADCAST_WINDOWS:
        items = F.broadcast(items)
    rows = docs.select(F.col(id_col).alias("id"), F.posexplode(windows(F.col(text_col), window, common)).alias("at", "x"))
    met = rows.select("id", "at", "x.hash", "x.slots").join(items, "hash")
    # one row per way of laying the item over the document: which windows match, which values meet
    laid = met.groupBy("id", "item", "of", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set("item_at").alias("hit"), F.collect_set(F.when(F.size("slots") > 0, F.struct("item_at", F.arrays_zip("item_slots", "slots").alias("pairs")))).alias("filled"))
    laid = laid.withColumn("all_pairs", F.flatten(F.transform("filled", lambda f: f["pairs"]))).withColumn("pairs", F.array_distinct("all_pairs"))
    values = F.array_distinct(F.transform("pairs", lambda p: p["item_slots"]))
    times = F.transform("pairs", lambda p: F.struct(p["item_slots"].alias("value"), F.size(F.filter("all_pairs", lambda q: q == p)).alias("n")))
    agreeing = let(times, lambda t: F.aggregate(values, F.lit(0), lambda n, v: n + F.array_max(F.transform(F.filter(t, lambda x: x["value"] == v), lambda x: x["n"]))))
    steady = (F.size("pairs") == F.size(values)) | ((F.size("all_pairs") - agreeing) * 2 <= F.size("hit") * window)
    return (laid.where(steady).groupBy("id", "item", "of")
            .agg(F.size(F.array_distinct(F.flatten(F.collect_list("hit")))).alias("hits"),
                 F.max(F.exists("pairs", lambda p: p["item_slots"] != p["slots"])).alias("reworded"))
            .where(F.col("hits") >= F.col("of") * share)
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), (F.col("hits") / F.col("of")).alias("coverage"), "reworded"))
