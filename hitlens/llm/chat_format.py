"""Conversations as token sequences with a loss mask over the assistant's words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Control strings of the template; each becomes one special token, so that no token spans a turn's edge.
START, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TURN = r"<\|turn\|>((?:(?!<\|)[\s\S])*)<\|text\|>((?:(?!<\|)[\s\S])*)<\|end\|>"


def escape(text: Column) -> Column:
    r"""Make control strings harmless: between ``<`` and ``|`` comes one more backslash."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape`` exactly."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def render(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: ``conv_col`` and ``formatted``, its turns in order.

    NULL roles and texts count as empty. Turns with equal numbers are ordered by role and text,
    repeated rows are repeated turns, and a NULL turn number comes first.
    """
    part = lambda c: escape(F.coalesce(F.col(c), F.lit("")))
    turn = F.struct(F.col(turn_col).alias("turn"), part(role_col).alias("role"), part(text_col).alias("text"))
    each = lambda t: F.concat(F.lit(START), t["role"], F.lit(TEXT), t["text"], F.lit(END))
    return turns.groupBy(conv_col).agg(F.array_join(F.transform(F.array_sort(F.collect_list(turn)), each), "").alias("formatted"))


def parse(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a rendered conversation, as they were before."""
    return F.transform(F.arrays_zip(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(1)).alias("role"),
                                    F.regexp_extract_all(formatted, F.lit(TURN), F.lit(2)).alias("text")),
                       lambda t: F.struct(unescape(t["role"]).alias("role"), unescape(t["text"]).alias("text")))


def load_tokenizer(spec: str):
    """A byte-level tokenizer with the template's control tokens, whose offsets include blanks."""
    from tokenizers import Tokenizer, processors

    tokenizer = Tokenizer.from_str(spec)
    tokenizer.add_special_tokens([START, TEXT, END])
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return tokenizer


def learned_spans(formatted: str, role: str) -> np.ndarray:
    """Start and end of every text of ``role``, sorted."""
    head, spans, at = f"{START}{role}{TEXT}", [], 0
    while (at := formatted.find(head, at)) >= 0:
        end = formatted.index(END, at)
        spans.append((at + len(head), end))
        at = end
    return np.array(spans, np.int64).reshape(-1, 2)


def loss_mask(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which tokens lie in one of the sorted spans, found by binary search on the span starts."""
    if not len(spans):
        return np.zeros(len(offsets), bool)
    span = np.searchsorted(spans[:, 0], offsets[:, 0], "right") - 1
    return (span >= 0) & (offsets[:, 0] < spans[span, 1])


def format_chats(turns: DataFrame, tokenizer: str, learn_role: str = "assistant", conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Render, encode and mask whole conversations, one row each.

    Columns: ``conv_col``, ``formatted``, ``ids`` (each conversation is encoded once) and
    ``mask`` (true for the tokens of the texts of ``learn_role``, which count in the loss).
    ``tokenizer`` is the content of a byte-level file of the ``tokenizers`` library; the
    template's three control tokens get the ids after its own. An empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load_tokenizer(tokenizer)
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                texts = part.column(1).to_pylist()
                coded = [coder.encode(t, add_special_tokens=False) for t in texts]
                masks = [loss_mask(np.array(c.offsets, np.int64).reshape(-1, 2), learned_spans(t, learn_role)) for c, t in zip(coded, texts)]
                yield pa.record_batch([part.column(0), part.column(1), pa.array([c.ids for c in coded], pa.list_(pa.int32())),
                                       pa.array([m.tolist() for m in masks], pa.list_(pa.bool_()))], ["id", "formatted", "ids", "mask"])

    kind = turns.schema[conv_col].dataType.simpleString()
    return render(turns, conv_col, turn_col, role_col, text_col).mapInArrow(
        run, f"`{conv_col}` {kind}, formatted string, ids array<int>, mask array<boolean>")


def masked_text(chats: DataFrame, tokenizer: str, conv_col: str = "conv_id") -> DataFrame:
    """``conv_col``, ``formatted`` and ``learned``, the text that the masked tokens stand for, unescaped."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load_tokenizer(tokenizer)
        for batch in batches:
            learned = []
            for ids, mask in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                # each text is decoded and unescaped alone: two texts may only together look like an escape
                runs, last = [], None
                for at in np.flatnonzero(mask).tolist():
                    if at - 1 != last:
                        runs.append([])
                    runs[-1].append(ids[at])
                    last = at
                learned.append([coder.decode(r, skip_special_tokens=False) for r in runs])
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(learned, pa.list_(pa.string()))], ["id", "formatted", "learned"])

    kind = chats.schema[conv_col].dataType.simpleString()
    decoded = chats.select(conv_col, "formatted", "ids", "mask").mapInArrow(run, f"`{conv_col}` {kind}, formatted string, learned array<string>")
    return decoded.withColumn("learned", F.array_join(F.transform("learned", unescape), ""))


def chat_digests(turns: DataFrame, tokenizer: str) -> DataFrame:
    """Lengths and digests of all conversations, read back from their formatted and masked form."""
    chats = masked_text(format_chats(turns, tokenizer), tokenizer).withColumn("turns", parse(F.col("formatted")))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
                        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
