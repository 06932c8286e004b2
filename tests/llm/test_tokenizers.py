"""Tokenisation against the public tokenizer libraries, on texts that the tests build."""

from __future__ import annotations

import base64
import os
import random
from collections import Counter

import pytest

from hitlens.llm import alignment, rank_bpe
from hitlens.llm.queries import tokenizer_file

#: Made up: pieces that meet in odd ways, such as repeated units, control strings and half-finished markup.
PARTS = ["ha", "a", "aa", "ana", "--", "=", "0", "00", "é", "ü", "汉", "их", "ال", "🙂", "👩‍💻", " ", "  ", "\n", "\t", "\r\n", " ", "▁", "'ll", "<|endoftext|>",
         "<s>", "<0x41>", "ﬁ", "Ａ", "\x00", "\x1c", "x", "The", " the"]
ODD = [None, "", " ", "a", "a", "word " * 50_000, "x" * 20_000, "🙂", " <|endoftext|> x"]


def odd_texts(n: int) -> list[str | None]:
    rng = random.Random(3)
    return ODD + ["".join(rng.choices(PARTS, k=rng.randint(1, 40))) for _ in range(n)]


def table(spark, texts):
    """Documents with columns that clash with the names used inside."""
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(texts)], "doc_id long, text string, id string, ids string, data string")


@pytest.fixture(scope="module", autouse=True)
def tokenizers():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")


def test_rank_bpe_equals_the_rank_library(spark):
    tiktoken = pytest.importorskip("tiktoken")
    ranks, texts = tokenizer_file("byte_bpe_multi_50k.tiktoken"), odd_texts(2000)
    table_of_ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    library = tiktoken.Encoding("own", pat_str=rank_bpe.SPLIT, mergeable_ranks=table_of_ranks, special_tokens={})
    rows = rank_bpe.round_trip(table(spark, texts), ranks).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.ids == library.encode_ordinary(text) and bytes(r.data) == text.encode()
        assert r.starts == library.decode_with_offsets(r.ids)[1]


def test_rank_bpe_decodes_tokens_that_split_a_character(spark):
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    whole = rank_bpe.encode(table(spark, ["𝔘𝔫"]), ranks).first()
    assert len(whole.ids) > 2 and set(whole.starts) == {0, 1}
    cut = spark.createDataFrame([(1, whole.ids[:-1]), (2, None), (3, [])], "doc_id long, ids array<int>")
    parts = {r.doc_id: bytes(r.data) for r in rank_bpe.decode(cut, ranks).collect()}
    assert "𝔘𝔫".encode().startswith(parts[1]) and parts[2] == parts[3] == b""


def test_rank_bpe_of_an_empty_table(spark):
    assert rank_bpe.round_trip(table(spark, ["a"]).limit(0), tokenizer_file("byte_bpe_multi_50k.tiktoken")).count() == 0


@pytest.fixture(scope="module")
def piece_model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def brute_alignment(text, a_tokens, b_tokens):
    """Groups and links from (id, bytes) tokens, by looking at every byte."""
    a_at, b_at = ([i for i, (_, raw) in enumerate(tokens) for _ in raw] for tokens in (a_tokens, b_tokens))
    links = sorted(set(zip(a_at, b_at)))
    groups, a_done, b_done = [], 0, 0
    for at in range(1, len(a_at) + 1):
        if at == len(a_at) or (a_at[at] != a_at[at - 1] and b_at[at] != b_at[at - 1]):
            a_end, b_end = a_at[at - 1] + 1, b_at[at - 1] + 1
            groups.append(([i for i, _ in a_tokens[a_done:a_end]], [i for i, _ in b_tokens[b_done:b_end]]))
            a_done, b_done = a_end, b_end
    return groups, [(a_tokens[i][0], b_tokens[j][0]) for i, j in links]


def test_alignment_equals_a_look_at_every_byte(spark, piece_model):
    from tokenizers import Tokenizer

    spec, texts = tokenizer_file("byte_bpe_50k.json"), odd_texts(600)
    (coder, a_table), (pieces, b_table) = alignment.byte_level(spec), alignment.word_pieces(piece_model)
    assert isinstance(coder, Tokenizer)
    part = lambda table, i: table.bytes[table.starts[i]:table.starts[i] + table.lengths[i]].tobytes()
    expected = {}
    for i, text in enumerate(texts):
        a = [(t, part(a_table, t)) for t in coder.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(t, part(b_table, t)) for t in pieces.encode(text)] if text else []
        same = text and b"".join(r for _, r in a) == b"".join(r for _, r in b) == f" {text}".encode()
        expected[i] = brute_alignment(text, a, b) if same else ([], [])
    assert sum(not groups for groups, _ in expected.values()) < 300 and any(texts[i] and not g for i, (g, _) in expected.items())
    documents = Counter(pair for _, links in expected.values() for pair in set(links))
    most = {a: max(n for (x, _), n in documents.items() if x == a) for a, _ in documents}

    aligned = alignment.align_tokens(table(spark, texts), spec, piece_model)
    rows = alignment.score_alignment(spark, aligned.withColumn("all_links", aligned["links"])).collect()
    assert len(rows) == len(texts)
    for r in rows:
        groups, links = expected[r.doc_id]
        assert [(g.a, g.b) for g in r.groups] == groups
        assert (r.n_a, r.n_b) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        assert {(x.a, x.b): x.times for x in r.all_links} == Counter(links)
        assert r.count_sum == sum(documents[p] for p in links) and r.n_best == sum(documents[p] == most[p[0]] for p in links)


def test_alignment_of_an_empty_table(spark, piece_model):
    none = alignment.align_tokens(table(spark, ["a"]).limit(0), tokenizer_file("byte_bpe_50k.json"), piece_model)
    assert alignment.score_alignment(spark, none).count() == 0
