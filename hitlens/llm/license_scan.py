"""Licence and copyright notices in texts, by ordered signature rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitlens.llm.columns import ascii_lower, let
from hitlens.llm.license_rules import BASE_PHRASES, CONFIDENCE, signature_rules

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SPAN = "struct<first:int,last:int>"


def spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def word_spans(words: Column, pattern: Column) -> Column:
    """First and last word (from 0) of every match of ``pattern`` in space-padded ``words``.

    The words before a match are counted from the gaps between matches.
    """
    bounded = F.concat(F.lit("(?<= )(?:"), pattern, F.lit(")(?= )"))
    parts = F.arrays_zip(F.split(words, bounded).alias("gap"), F.regexp_extract_all(words, bounded, F.lit(0)).alias("match"))
    start = F.struct(F.lit(-1).alias("at"), F.lit(None).cast(f"array<{SPAN}>").alias("spans"))

    def add(done: Column, part: Column) -> Column:
        first = done["at"] + spaces(part["gap"])
        last = first + spaces(part["match"])
        span = F.array(F.struct(first.alias("first"), last.alias("last")))
        return F.struct(F.coalesce(last, first).alias("at"),
                        F.when(part["match"].isNull(), done["spans"]).otherwise(F.concat(F.coalesce(done["spans"], F.array().cast(f"array<{SPAN}>")), span)).alias("spans"))

    return F.coalesce(F.aggregate(parts, start, add, lambda x: x["spans"]), F.array().cast(f"array<{SPAN}>"))


def detections(words: Column, rules: list[tuple[float, str, str, str]]) -> Column:
    """Every match of every rule whose keyword stands in the text: place, rule number, label, confidence."""
    table = F.array(*(F.struct(F.lit(n).alias("rule"), F.lit(label).alias("label"), F.lit(sure).alias("sure"),
                               F.lit(keyword).alias("keyword"), F.lit(pattern).alias("pattern"))
                      for n, (sure, label, keyword, pattern) in enumerate(rules)))
    active = F.filter(table, lambda r: F.contains(words, r["keyword"]))
    return F.flatten(F.transform(active, lambda r: F.transform(word_spans(words, r["pattern"]), lambda s: F.struct(
        s["first"].alias("first"), F.negative(s["last"]).alias("till"), r["rule"].alias("rule"), r["label"].alias("label"), r["sure"].alias("sure")))))


def resolve(found: Column) -> Column:
    """Settle overlaps from left to right.

    A detection inside another one goes; of equal places the earlier rule wins; where two
    only overlap in part, the one of the earlier rule stays.
    """
    kind = "array<struct<first:int,till:int,rule:int,label:string,sure:double>>"

    def step(kept: Column, d: Column) -> Column:
        last = F.get(kept, F.size(kept) - 1)
        inside = F.negative(d["till"]) <= F.negative(last["till"])
        overlaps = d["first"] <= F.negative(last["till"])
        return (F.when(F.size(kept) == 0, F.array(d)).when(inside | (overlaps & (d["rule"] > last["rule"])), kept)
                .when(overlaps, F.concat(F.slice(kept, 1, F.size(kept) - 1), F.array(d))).otherwise(F.concat(kept, F.array(d)))).cast(kind)

    return F.aggregate(F.array_sort(found), F.array().cast(kind), step)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices of each text, one row per input row, computed within the row.

    Columns: ``id_col``; ``n_words``; ``base``, the places of the base phrases (first and last
    word, label), all of them; ``notices``, the other rules' detections after overlaps are
    settled (with ``sure``, their confidence). Texts without a notice, empty texts and NULL
    have empty arrays. A-Z count as lower case; words are runs of letters, digits and all
    characters outside ASCII.
    """
    rules = [(CONFIDENCE[kind], label, keyword, pattern) for kind, label, keyword, pattern in signature_rules()]
    base = [(1.0, label, phrase, phrase) for phrase, label in BASE_PHRASES]
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(ascii_lower(F.coalesce(text_col, F.lit(""))), SEPARATORS, " ")), F.lit(" "))
    keywords = sorted({k for _, _, k, _ in rules + base})
    keywords = [k for k in keywords if not any(other != k and k.startswith(other) for other in keywords)]

    def scan(w: Column) -> Column:
        some = w.rlike(f" (?:{'|'.join(keywords)})")
        none = F.array().cast("array<struct<first:int,till:int,rule:int,label:string,sure:double>>")
        return F.struct(F.when(w == "  ", 0).otherwise(spaces(w) - 1).cast("long").alias("n_words"),
                        F.when(some, detections(w, base)).otherwise(none).alias("base"),
                        F.when(some, resolve(detections(w, rules))).otherwise(none).alias("notices"))

    plain = lambda d: F.struct(d["first"].alias("first"), F.negative(d["till"]).alias("last"), d["label"].alias("label"), d["sure"].alias("sure"))
    return docs.select(F.col(id_col), F.explode(F.array(let(words, scan))).alias("_scan")).select(
        id_col, "_scan.n_words", F.transform("_scan.base", plain).alias("base"), F.transform("_scan.notices", plain).alias("notices"))
