"""The filter audit against plain Python, on small tables that the tests build."""

from __future__ import annotations

import itertools
import random
import re

from hitlens.llm.filter_audit import audit_filters

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, part string, words string"  # the last two only clash with inner names


def failures(text: str, doc_id: int | None, copies: dict) -> set[str]:
    words = WORD.findall(text)
    found = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
             "D": bool(re.search(r"[#$%&*|]", text)), "E": doc_id is not None and any(i < doc_id for i in copies[text])}
    return {name for name, fails in found.items() if fails}


def expected(rows, labels):
    copies = {}
    for i, text, _ in rows:
        copies.setdefault(text or "", []).extend([i] if i is not None else [])
    docs = [(i, source or "", failures(text or "", i, copies)) for i, text, source in rows]
    good, toxic = {i for i, q, _ in labels if q == 1} - {None}, {i for i, _, t in labels if t == 1} - {None}
    orders = ["".join(p) for p in itertools.permutations("ABCDE")]
    found, shares = {}, {}
    for part, order in itertools.product({d[1] for d in docs}, orders):
        left = [d for d in docs if d[1] == part]
        every = list(left)
        for step, name in enumerate(order, 1):
            removed = [d for d in left if name in d[2]]
            left = [d for d in left if name not in d[2]]
            shares[part, name] = shares.get((part, name), 0) + len(removed)
            failing = [d for d in every if name in d[2]]
            found[part, order, step] = (len(left), len(removed), len(failing) - len(removed), sum(d[2] == {name} for d in every),
                                        sum(d[0] in good for d in removed), sum(d[0] in toxic for d in removed))
    return {(part, order, step): (*counts, shares[part, order[step - 1]]) for (part, order, step), counts in found.items()}


def test_every_order_of_filters_equals_plain_python(spark):
    rng = random.Random(2)
    kinds = [lambda: " ".join(f"w{rng.randrange(k)}" for _ in range(n)) for n, k in ((250, 900), (250, 40), (30, 99))]
    texts = [None, "", "", " \t\x0b", "É x", "a" * 300_000, "tail ends here", "word\x1cword"]
    for _ in range(60):
        text = rng.choice(kinds)()
        texts += [text + rng.choice(["", " #", " |x", " ABCDEFGHIJ" * 4, "é" * 40])] * rng.choice([1, 1, 3])
    rows = [(i, t, rng.choice([None, "", "web", "books"])) for i, t in enumerate(texts)]
    rows += [(None, texts[9], "web"), (5, texts[5], "web"), rows[20]]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(40)] + [(3, 1, 0), (3, 0, 1), (None, 1, 1), (10**9, 1, 1)]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)
    labels_table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit_filters(spark, docs, labels_table).collect()}
    assert got == expected(rows, labels)


def test_an_empty_table_has_no_parts(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert audit_filters(spark, docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
