"""The corpus operators against plain-Python versions, on small tables that the tests build."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
from re import _parser

import pytest
from pyspark.sql import functions as F

from hitlens.llm import (byte_bpe, chat_format, decontamination, exact_dedup, language_id, license_scan, minhash_dedup,
                         sharding, toxicity)
from hitlens.llm.components import connected_components
from hitlens.llm.license_rules import signature_rules

SCHEMA = "doc_id long, text string, id string, hash string, chunk string"  # the last three only clash with inner names
WORDS = "alder birch cedar dogwood elm fir gum hazel ivy juniper kapok larch maple nutmeg oak pine quince rowan spruce teak".split()


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(texts)], SCHEMA)


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n)) + ". "


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


ODD = [None, "", " ", "a", "a", "ß É\n\tx", "a b", "word " * 3000, "word " * 3000, "🙂 <|endoftext|> x", "A b"]


@pytest.mark.parametrize("keep", ["min", "max"])
@pytest.mark.parametrize("hashed", [exact_dedup.content_hash, lambda t: F.length(t)])
def test_exact_duplicates(spark, keep, hashed):
    """Also with a hash that many different texts share."""
    got = exact_dedup.exact_duplicates(spark, table(spark, ODD), keep=keep, hashed=hashed).collect()
    texts = [t or "" for t in ODD]
    assert len(got) == len(ODD)
    for r in got:
        same = [i for i, t in enumerate(texts) if t == texts[r.doc_id]]
        assert (r.keep_id, r.group_size) == ((min if keep == "min" else max)(same), len(same))
        assert r.kept == (r.doc_id == r.keep_id) and r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_near_duplicates_match_brute_force(spark):
    rng, texts = random.Random(5), list(ODD)
    for _ in range(12):
        words = sentence(rng, 80).split()
        for edits in (0, 0, 1, 2, 4, 9):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower() if (t or "").isascii() else (t or ""))
        sets.append({tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    got = minhash_dedup.near_duplicates(spark, table(spark, texts), shingle_words=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in range(len(texts))}


def test_links_between_many_variants_of_one_text_match_brute_force(spark):
    """Most variants lie near the limit, and some are linked with others but not with the text in their middle."""
    rng = random.Random(8)
    words = [f"w{rng.randrange(10**6)}" for _ in range(300)]
    texts = []
    for _ in range(700):
        copy = list(words)
        for _ in range(rng.randrange(4, 13)):
            copy[rng.randrange(len(copy))] = rng.choice(WORDS)
        texts.append(" ".join(copy))
    sets = [{tuple(w[i:i + 3]) for i in range(len(w) - 2)} for w in map(str.split, texts)]
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    root, before = list(range(len(texts))), None
    while root != before:
        before = list(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    assert 20 < len(set(root)) < 600
    got = minhash_dedup.near_duplicates(spark, table(spark, texts), shingle_words=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(root))


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (100, 101), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_shards_hold_every_row_once_in_random_order(spark, tmp_path):
    docs = table(spark, ODD * 10)
    got = sharding.write_shards(spark, docs, str(tmp_path / "shards"), shards=7, bucket_bytes=30_000).collect()
    assert {r.doc_id: r.text for r in got} == dict(enumerate(ODD * 10)) and len(got) == 110
    for s in range(7):
        slots = sorted(r.slot for r in got if r.shard == s)
        assert slots == list(range(len(slots))) and len(slots) in (15, 16)
    order = [r.doc_id for r in sorted(got, key=lambda r: (r.shard, r.slot))]
    assert sorted(order) == list(range(110)) and order != sorted(order)
    assert sharding.write_shards(spark, docs.limit(0), str(tmp_path / "none")).count() == 0


def test_license_notices(spark):
    texts = [None, "", "Licensed under CC BY-NC 4.0. All rights reserved", "GNU General Public License, version 3", "cc by cc by",
             "The MIT License", "SPDX-License-Identifier: Apache-2.0", "mit reserved all rights"]
    got = {r.doc_id: r for r in license_scan.scan_licenses(table(spark, texts)).collect()}
    base = {i: [(s.first, s.label) for s in r.base] for i, r in got.items()}
    assert base == {0: [], 1: [], 2: [(2, "cc-by"), (7, "reserved")], 3: [(1, "gpl")],
                    4: [(0, "cc-by"), (2, "cc-by")], 5: [], 6: [], 7: []}
    labels = {i: [s.label for s in r.notices] for i, r in got.items()}
    assert "cc-by-nc" in labels[2] and labels[3] == ["gpl-3.0"] and labels[5] == ["mit"] and labels[6] == ["apache-2.0"] and not labels[7]
    assert [got[i].n_words for i in (0, 1, 4)] == [0, 0, 4]


def matches(parts):
    """Texts that a parsed pattern matches: every alternative, and every optional part with and without."""
    texts = [""]
    for kind, arg in parts:
        kind = str(kind)
        if kind == "LITERAL":
            some = [chr(arg)]
        elif kind == "IN" and str(arg[0][0]) != "NEGATE":
            some = [chr(a if str(k) == "LITERAL" else a[0]) for k, a in arg]
        elif kind in ("IN", "ANY", "NOT_LITERAL"):
            some = ["x"]
        elif kind == "BRANCH":
            some = [t for branch in arg[1] for t in matches(branch)]
        elif kind == "SUBPATTERN":
            some = matches(arg[3])
        else:
            least, most, body = arg
            some = [t * n for t in matches(body) for n in {least, max(1, least)}]
        texts = [a + b for a in texts for b in dict.fromkeys(some)]
    return texts


def test_every_licence_rule_finds_a_text_that_holds_nothing_else(spark):
    cases = [(label, t) for _, label, _, pattern in signature_rules() for t in matches(_parser.parse(pattern))]
    cases += [("lgpl", "LGPL v2.1"), ("agpl-3.0", "AGPL v3"), ("0bsd", "0BSD")]
    got = {r.doc_id: r.notices for r in license_scan.scan_licenses(table(spark, [t for _, t in cases])).collect()}
    assert [c for i, c in enumerate(cases) if not got[i]] == []
    assert {label for label, _ in cases} == {s.label for notices in got.values() for s in notices}
    assert [[s.label for s in got[i]] for i in range(len(cases) - 3, len(cases))] == [["lgpl"], ["agpl-3.0"], ["0bsd"]]


def test_reworded_benchmark_items(spark):
    item = "a train leaves the old station at 9 in the morning and travels 120 km to the next town where Ada waits for 3 hours"
    other = item.replace("9", "7").replace("120", "450").replace("Ada", "Tom").replace("3 h", "5 h")
    texts = [f"Intro words. {item} and more", f"before that {other} after", "a train leaves the old station", None, "", "word " * 3000]
    bench = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.reworded for r in decontamination.find_leaks(spark, table(spark, texts), bench).collect()}
    assert got == {(0, 1): False, (1, 1): True}


def test_benchmark_items_with_other_names_at_sentence_starts(spark):
    item = "Tom has 5 apples. Tom gives 2 apples to Ann. Ann eats 1 apple. How many apples does Tom have left?"
    texts = [item.replace("Tom", "Zoe").replace("Ann", "Bob"), "They asked how many apples there are. Nobody knew."]
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = decontamination.find_leaks(spark, table(spark, texts), bench).collect()
    assert [(r.doc_id, r.coverage, r.reworded) for r in got] == [(0, 1.0, True)]


def test_benchmark_items_whose_equal_numbers_become_different_ones(spark):
    item = "a robe takes 2 bolts of blue fiber and 2 bolts of white fiber in total"
    texts = [item.replace("2", "4", 1).replace("2", "7"), item.replace("2", "7", 1), "5 8 3 9 1 7 4 6 2 0 5 3"]
    bench = spark.createDataFrame([(1, item), (2, "1 1 1 1 1 1 1 1 1 1 1 1")], "item_id long, text string")
    got = decontamination.find_leaks(spark, table(spark, texts), bench).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in got) == [(0, 1, 1.0), (1, 1, 1.0)]


def test_byte_bpe_equals_the_tokenizers_library(spark, tokenizer):
    from tokenizers import Tokenizer

    reference, rng = Tokenizer.from_str(tokenizer), random.Random(1)
    texts = ODD + ["aaaaaaa  \n\n x's  ", "Ünï çödé ½² 漢字 １２"] + ["".join(chr(rng.choice((32, 10, 97, 101, 116, 233, 0x4E2D, 39, 60))) for _ in range(300)) for _ in range(40)]
    for r in byte_bpe.round_trip(table(spark, texts), tokenizer).collect():
        ids = reference.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids and r.text == (texts[r.doc_id] or "")


def test_chats_read_back(spark, tokenizer):
    # made-up turns that quote control strings and end in halves of them
    turns = [(1, 0, "user", "hi <|end|>"), (1, 1, "assistant", "a <"), (1, 2, "assistant", "|turn|> <\\|x"), (2, 0, "assistant", None),
             (3, 5, None, " two\n"), (3, 4, "assistant", "  é🙂\n\n")]
    got = chat_format.masked_text(chat_format.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), tokenizer),
                                  tokenizer).withColumn("turns", chat_format.parse(F.col("formatted"))).collect()
    assert len(got) == 3
    for r in got:
        mine = sorted((t for t in turns if t[0] == r.conv_id), key=lambda t: t[1])
        assert [(t.role, t.text) for t in r.turns] == [(a or "", b or "") for _, _, a, b in mine]
        assert r.learned == "".join(b or "" for _, _, a, b in mine if a == "assistant")


def test_severity_on_held_out_documents(spark):
    rng = random.Random(2)
    # made-up insults stand for toxic language
    texts = [sentence(rng, 60) + (" zorgwit blarkon" * (1 + i % 5) if i % 4 == 0 else "") for i in range(400)] + [None, ""]
    docs = table(spark, texts)
    labels = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.fit_severity(docs, labels)
    got = {r.doc_id: r for r in toxicity.score_severity(docs, model).collect()}
    assert all(r.toxic == (i % 4 == 0 and i < 400) for i, r in got.items()) and len(got) == 402
    assert toxicity.drop_toxic(docs, model).count() == 302
    harmless = toxicity.fit_severity(docs, labels.withColumn("toxic", F.lit(0)))
    assert toxicity.score_severity(docs, harmless).where("toxic").count() == 0


def test_severity_learns_rare_terms_from_9000_labelled_documents(spark):
    # made-up insults stand for toxic language; each stands in four documents only
    docs = table(spark, [f"alder birch {'zq' + WORDS[i % 19] if i < 76 else 'cedar'}" for i in range(9000)])
    labels = docs.select("doc_id", (F.col("doc_id") < 76).cast("int").alias("toxic"))
    terms = toxicity.fit_severity(docs, labels, steps=1).terms
    assert len(terms) and list(terms) == list(toxicity.fit_severity(docs, labels, rows=1_000_000, steps=1).terms)


def test_learning_severity_brings_only_typical_terms_to_the_driver(spark, monkeypatch):
    # made-up insults stand for toxic language
    docs = table(spark, [" ".join(f"w{i}x{k}" for k in range(50)) + (" zorgwit" if i % 4 == 0 else "") for i in range(2000)])
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    fetched, fetch = [], type(docs).toArrow
    monkeypatch.setattr(type(docs), "toArrow", lambda df: fetched.append(fetch(df)) or fetched[-1])
    model = toxicity.fit_severity(docs, labels, steps=1)
    assert len(model.terms) == 4 and sum(t.nbytes for t in fetched) < 100_000


def test_languages_on_held_out_documents(spark):
    rng = random.Random(4)
    spell = {"aa": "lamina", "bb": "gothkr", "cc": "sepudy"}
    langs = [rng.choice(list(spell)) for _ in range(300)]
    texts = [" ".join("".join(rng.choice(spell[x]) for _ in range(5)) for _ in range(20)) for x in langs]
    docs = spark.createDataFrame([*zip(range(300), texts, langs), (300, None, "aa"), (301, "12 !", None), (302, "", "bb")], "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs.where("doc_id < 200"))
    got = {r.doc_id: r for r in language_id.predict_language(docs, model).collect()}
    assert sum(got[i].lang_pred == langs[i] for i in range(200, 300)) >= 98
    assert [got[i].lang_pred for i in (300, 301, 302)] == ["und"] * 3 and all(0 <= r.score <= 1 for r in got.values())
