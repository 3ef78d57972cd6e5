"""Token counts by heap-and-linked-list byte-pair merging.

A piece of text starts as one symbol per byte. The adjacent pair of lowest merge rank (leftmost on a
tie) is popped from a heap and joined in a linked list until no ranked pair is left, so a piece of n
bytes costs O(n log n) however long it is. The count is the initial symbols minus the merges; no token
ids are looked up or emitted.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache
from heapq import heapify, heappop, heappush

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docharvest.llm.common import id_and_text, map_texts, read_table, tokenizer_file

# Distinct strings whose counts a worker remembers in each of two tables, emptied when full.
REMEMBERED = 700_000


# The byte-level pre-tokenizer's split.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Stands for "not to be counted alone" among the counts of chunks; larger than any sum of counts.
UNSAFE = -(1 << 60)


def byte_alphabet() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def count_merges(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many merges the ranks allow on a sequence of symbols."""
    n = len(symbols)
    symbols = [*symbols, None]
    after, before = list(range(1, n + 2)), list(range(-1, n))
    heap = [(r, i, p) for i, p in enumerate(zip(symbols[: n - 1], symbols[1:n])) if (r := ranks.get(p)) is not None]
    heapify(heap)
    merges = 0
    while heap:
        _, i, pair = heappop(heap)
        j = after[i]
        if symbols[i] != pair[0] or symbols[j] != pair[1]:
            continue  # one of the two was merged meanwhile
        symbols[i], symbols[j] = pair[0] + pair[1], None
        k = after[i] = after[j]
        after[j] = n
        before[k] = i
        merges += 1
        for left, right in ((before[i], i), (i, k)):
            if left >= 0 and right < n:
                p = (symbols[left], symbols[right])
                if (r := ranks.get(p)) is not None:
                    heappush(heap, (r, left, p))
    return merges


class Remembered(dict):
    """Results of a function of a string, each computed when first asked for."""

    def __init__(self, compute: Callable[[str], int]):
        super().__init__()
        self.compute = compute

    def __missing__(self, key: str) -> int:
        value = self.compute(key)
        if len(key) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = value
        return value


class TokenCounter:
    """Counts the tokens of texts by the merges of a byte-level BPE tokenizer file (JSON)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, split = spec["model"], spec["pre_tokenizer"]
        added = spec["added_tokens"]
        plain = model["type"] == "BPE" and split["type"] == "ByteLevel" and split["use_regex"]
        if not plain or split["add_prefix_space"] or spec["normalizer"] or model.get("ignore_merges"):
            raise ValueError("only byte-level BPE files without a normalizer or prefix space are supported")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("added tokens that take in white space or match whole words only are not supported")
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {tuple(p): rank for rank, p in enumerate(pairs)}
        self.alphabet = byte_alphabet()
        self.pieces = Remembered(self._piece)
        self.chunks = Remembered(self._chunk)
        whole = sorted((re.escape(t["content"]) for t in added), key=len, reverse=True)
        self.special = re.compile("|".join(whole)) if whole else None

    def _piece(self, piece: str) -> int:
        symbols = [self.alphabet[b] for b in piece.encode()]
        return len(symbols) - count_merges(symbols, self.ranks)

    def _chunk(self, chunk: str) -> int:
        """Tokens of a space and the chunk after it."""
        if not chunk or chunk[-1].isspace():
            return UNSAFE
        return self._part(f" {chunk}")

    def _part(self, part: str) -> int:
        return sum(map(self.pieces.__getitem__, SPLIT.findall(part)))

    def count(self, text: str) -> int:
        """Tokens of one text; a special token's string inside it counts as one token.

        No piece runs from a visible character over into the space after it, so the text is cut at its
        single spaces and equal chunks are split and merged once. Only where white space meets a space
        does the split depend on what follows; such a text is split as a whole.
        """
        parts = self.special.split(text) if self.special else [text]
        total = len(parts) - 1
        for part in parts:
            first, *chunks = part.split(" ")
            count = sum(map(self.chunks.__getitem__, chunks))
            if count < 0 or chunks and (not first or first[-1].isspace()):
                total += self._part(part)
            else:
                total += self._part(first) + count
        return total


@lru_cache(maxsize=1)
def shared_counter(definition: str) -> TokenCounter:
    """One counter per worker process, so what it remembers serves later tasks too."""
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every text (null or empty: 0 tokens).

    ``tokenizer`` is the path of a byte-level BPE file on the driver, which sends its content to the
    tasks. ``over_limit`` tells whether the text has more than ``limit`` tokens.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def start():
        count = shared_counter(definition.value).count
        return lambda texts: {"n_bytes": [len(t) for t in texts], "n_tokens": [count(t.decode()) for t in texts]}

    counted = map_texts(id_and_text(docs), start, "n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, to plan batches and to find texts over a context length of 512."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
