"""Render conversations for fine-tuning, with a loss mask over the assistant's tokens.

A conversation is rendered as one text and encoded once. Tokens know their span in that text, so the mask follows
from the sorted spans of the turns by binary search, without encoding parts of it again.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.tables import digest

START, MIDDLE, END = "<|turn|>", "<|says|>", "<|over|>"
#: Strings that steer a model: the template's own and those of other common ones.
CONTROL = (START, MIDDLE, END, "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|system|>", "<|user|>", "<|assistant|>",
           "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
#: An invisible character that breaks a control string inside a text.
BREAK = "\u2060"
#: What the control strings begin with; a text without these needs no second look.
OPENERS = sorted({c[0] for c in CONTROL})
_FOLLOWED = [(re.escape(x), "|".join(re.escape(c[1:]) for c in CONTROL if c[0] == x)) for x in OPENERS]
_PLAIN = re.compile("|".join(f"{x}{BREAK}*(?={rest})" for x, rest in _FOLLOWED))
_BROKEN = re.compile("|".join(f"{x}{BREAK}+(?={rest})" for x, rest in _FOLLOWED))

RANKS = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FORMATTED = "conv_id long, formatted string, tokens array<int>, loss array<boolean>"
READ = "conv_id long, n_turns long, turns string, loss_text string, formatted_chars long, n_tokens long, n_loss_tokens long"


def escape(text: str) -> str:
    """Put a break, or one more, behind the first character of every control string."""
    return _PLAIN.sub(lambda m: m[0] + BREAK, text) if any(x in text for x in OPENERS) else text


def unescape(text: str) -> str:
    return _BROKEN.sub(lambda m: m[0][:-1], text) if BREAK in text else text


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation and the spans of the assistant's texts in its UTF-8 bytes."""
    parts, spans, size = [], [], 0
    for role, text in turns:
        head, body = (START + escape(role) + MIDDLE).encode(), escape(text).encode()
        if role == "assistant":
            spans.append((size + len(head), size + len(head) + len(body)))
        parts += [head, body, END.encode()]
        size += len(head) + len(body) + len(END)
    return b"".join(parts).decode(), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a rendered conversation as they were before."""
    turns = [x.partition(MIDDLE) for x in formatted.split(END)[:-1]]
    return [(unescape(role.removeprefix(START)), unescape(text)) for role, _, text in turns]


def encoder(folder: str):
    """The tokenizer with the template's marks as extra tokens, and the length of each token in bytes."""
    import tiktoken

    with open(os.path.join(folder, RANKS), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    marks = {mark: max(ranks.values()) + 2 + i for i, mark in enumerate((START, MIDDLE, END))}
    sizes = np.zeros(max(marks.values()) + 1, np.int64)
    for token, i in [*ranks.items(), *((k.encode(), v) for k, v in marks.items())]:
        sizes[i] = len(token)
    return tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=marks), set(marks), sizes


def loss_mask(ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens lie in the spans; ``ends`` are the tokens' ends in the text. Both are sorted."""
    mask = np.zeros(len(ends), bool)
    bounds = np.searchsorted(ends, np.array(spans, np.int64).reshape(-1, 2), side="right")
    for first, last in bounds:
        mask[first:last] = True
    return mask


def format_chats(rows: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per conversation: conv_id, ``formatted`` text, its ``tokens`` and the ``loss`` mask over them.

    Turns come in the order of ``turn``, equal ones by role and text. A missing role or text is empty, missing turns
    come first, rows without a conv_id form one conversation. Control strings inside texts are escaped; ``read_turns``
    gives the turns back. The tokenizer's folder defaults to the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, marks, sizes = encoder(folder)
        for batch in batches:
            for i in range(0, batch.num_rows, 200):
                part = batch.slice(i, 200)
                texts, tokens, masks = [], [], []
                for turns in part.column("turns").to_pylist():
                    text, spans = render([(x["role"], x["text"]) for x in turns])
                    ids = np.array(encoding.encode(text, allowed_special=marks), np.int32)
                    texts.append(text)
                    tokens.append(ids)
                    masks.append(loss_mask(np.cumsum(sizes[ids]), spans))
                yield pa.RecordBatch.from_arrays(
                    [part.column("conv_id"), pa.array(texts, pa.string()), pa.array(tokens, pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.bool_()))],
                    ["conv_id", "formatted", "tokens", "loss"])

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = rows.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return chats.mapInArrow(encode, FORMATTED)


def read_back(formatted: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """What formatted conversations hold: conv_id, ``turns`` (role, newline, text, newline for each), n_turns, and
    ``loss_text``, the text of all tokens under the mask as it was before escaping, and formatted_chars, n_tokens and
    n_loss_tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, _, _ = encoder(folder)
        for batch in batches:
            counts, turns, losses, sizes = [], [], [], []
            for text, tokens, loss in zip(*(batch.column(c) for c in ("formatted", "tokens", "loss")), strict=True):
                said = read_turns(text.as_py())
                ids, mask = tokens.values.to_numpy(), loss.values.to_numpy(zero_copy_only=False)
                edges = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)
                counts.append(len(said))
                turns.append("".join(f"{role}\n{x}\n" for role, x in said))
                sizes.append((len(text.as_py()), len(ids), int(mask.sum())))
                losses.append("".join(unescape(encoding.decode_bytes(ids[a:b].tolist()).decode()) for a, b in edges))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(counts, pa.int64()), pa.array(turns, pa.string()), pa.array(losses, pa.string()),
                                              *(pa.array([x[i] for x in sizes], pa.int64()) for i in range(3))],
                                             READ.replace(",", "").split()[::2])

    return formatted.select("conv_id", "formatted", "tokens", "loss").mapInArrow(decode, READ)


def chat_report(rows: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations, read them back, and digest their turns and the text that the loss is taken over."""
    return read_back(format_chats(rows, tokenizer_dir), tokenizer_dir).select(
        "conv_id", "n_turns", digest("turns").alias("turns_sha256"), F.length("loss_text").cast("long").alias("loss_chars"),
        digest("loss_text").alias("loss_sha256"), "formatted_chars", "n_tokens", "n_loss_tokens")
