"""Benchmark decontamination with an FM-index over every shard of training text.

A task takes whole documents as a shard, turns their words into symbols and builds an FM-index: a suffix
array by prefix doubling, the Burrows-Wheeler transform in a wavelet matrix, and every eighth suffix
position. All windows of the benchmark are searched backwards at once, their occurrences are located by
walking to the next sampled position, and overlapping occurrences merge into removal spans.

Words that no benchmark item holds cannot be part of an occurrence, so only stretches of known words that
are long enough for the shortest window enter the index. Documents are never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docharvest.llm.common import id_and_text, map_texts, read_table
from docharvest.session import cut_lineage

WINDOW = 10
# Every so many text positions keep their place in the suffix array.
SAMPLE = 8
# Bytes of benchmark windows that a task holds at a time; a larger benchmark is searched block by block.
BLOCK_BYTES = 32 << 20

# Letters and digits in lower case, bytes of other scripts as they are, everything else as a space.
WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x61 <= b <= 0x7A or 0x30 <= b <= 0x39 else 0x20
    for b in range(256)
)
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class WaveletMatrix:
    """Counts of a symbol before a position of a sequence, for many symbols and positions at once."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (values >> bit) & 1
            before = np.zeros(len(values) + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            self.levels.append((bit, len(values) - int(before[-1]), before))
            values = np.concatenate([values[ones == 0], values[ones == 1]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        start, end = np.zeros_like(ends), ends
        for bit, zeros, before in self.levels:
            one = (symbols >> bit) & 1 == 1
            start = np.where(one, zeros + before[start], start - before[start])
            end = np.where(one, zeros + before[end], end - before[end])
        return end - start


def suffix_array(keys: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by prefix doubling; equal runs must end in distinct keys."""
    n, width = len(keys), 1
    rank = keys.astype(np.int64)
    while True:
        order = np.argsort(rank, kind="stable")
        steps = np.zeros(n, np.int64)
        steps[1:] = rank[order][1:] != rank[order][:-1]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(steps)
        if rank[order[-1]] == n - 1:
            return order
        following = np.zeros(n, np.int64)
        following[:-width] = rank[width:] + 1
        rank = rank * (n + 1) + following
        width *= 2


class FMIndex:
    """Full-text index of a symbol sequence in which 0 separates stretches; it must end in 0."""

    def __init__(self, text: np.ndarray, symbols: int):
        n = len(text)
        # Each separator gets a rank of its own, so no comparison of suffixes runs past it.
        ends = np.flatnonzero(text == 0)
        keys = text.astype(np.int64) + len(ends)
        keys[ends] = np.arange(len(ends))
        order = suffix_array(keys)
        self.transform = text[order - 1]
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])
        self.wavelet = WaveletMatrix(self.transform, int(symbols).bit_length())
        # Stretch starts are sampled too: a walk to the left then never has to cross a separator.
        sampled = (order % SAMPLE == 0) | (self.transform == 0)
        self.sampled = sampled
        self.sample_rank = np.cumsum(sampled) - 1
        self.samples = order[sampled]
        self.size = n

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges of right-aligned patterns, extended to the left one symbol at a time."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size, np.int64)
        for step in range(patterns.shape[1]):
            on = np.flatnonzero((step < lengths) & (low < high))
            symbol = patterns[on, patterns.shape[1] - 1 - step]
            low[on] = self.smaller[symbol] + self.wavelet.rank(symbol, low[on])
            high[on] = self.smaller[symbol] + self.wavelet.rank(symbol, high[on])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix-array rows."""
        rows, found, steps = rows.copy(), np.zeros(len(rows), np.int64), 0
        left = np.arange(len(rows))
        while len(left):
            done = self.sampled[rows[left]]
            found[left[done]] = self.samples[self.sample_rank[rows[left[done]]]] + steps
            left = left[~done]
            symbol = self.transform[rows[left]]
            rows[left] = self.smaller[symbol] + self.wavelet.rank(symbol, rows[left])
            steps += 1
        return found


@dataclass
class Phrases:
    """Distinct windows of benchmark items as symbols of their own vocabulary, and the items they come from."""

    vocabulary: dict[bytes, int]
    patterns: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]

    @classmethod
    def of(cls, rows: list[tuple[bytes, list[str]]], window: int) -> Phrases:
        vocabulary: dict[bytes, int] = {}
        patterns, lengths = np.zeros((len(rows), window), np.int64), np.zeros(len(rows), np.int64)
        for at, (phrase, _) in enumerate(rows):
            symbols = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in phrase.split()]
            patterns[at, window - len(symbols) :] = symbols
            lengths[at] = len(symbols)
        return cls(vocabulary, patterns, lengths, [items for _, items in rows])


def mark_occurrences(words: list[list[bytes]], phrases: Phrases, hit: np.ndarray, items: list[set[str]]) -> None:
    """Index one shard and mark the words inside occurrences of the phrases, and whose they are.

    ``hit`` has a flag for each word and one more after each document; ``items`` gets the item ids by document.
    """
    if not len(phrases.lengths):
        return
    closed = chain.from_iterable(chain(w, (b"",)) for w in words)
    symbols = np.fromiter(map(phrases.vocabulary.get, closed, repeat(0)), np.int64, len(hit))
    known = np.concatenate([[0], symbols != 0, [0]]).astype(np.int8)
    starts, ends = np.flatnonzero(np.diff(known) == 1), np.flatnonzero(np.diff(known) == -1)
    long = ends - starts >= phrases.lengths.min()
    # Each kept stretch takes in the unknown word or document end after it as its separator.
    edges = np.zeros(len(hit) + 1, np.int8)
    edges[starts[long]] = 1
    edges[ends[long] + 1] -= 1
    places = np.flatnonzero(np.cumsum(edges[:-1]))
    if not len(places):
        return
    index = FMIndex(symbols[places], len(phrases.vocabulary) + 1)
    low, high = index.search(phrases.patterns, phrases.lengths)
    counts = high - low
    which = np.repeat(np.arange(len(counts)), counts)
    rows = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
    found = places[index.locate(rows)]
    change = np.zeros(len(hit) + 1, np.int64)
    np.add.at(change, found, 1)
    np.add.at(change, found + phrases.lengths[which], -1)
    hit |= np.cumsum(change[:-1]) > 0
    doc_ends = np.cumsum([len(w) + 1 for w in words])
    docs = np.searchsorted(doc_ends, found, side="right")
    for pair in np.unique(docs * len(counts) + which).tolist():
        items[pair // len(counts)].update(phrases.items[pair % len(counts)])


def benchmark_phrases(benchmark: DataFrame, window: int) -> DataFrame:
    """``phrase, items``: each distinct window of all items, its words joined by a space, and the ids of its items."""

    def apply(texts):
        found = []
        for words in map(words_of, texts):
            starts = range(max(1, len(words) - window + 1) if words else 0)
            found.append(list({b" ".join(words[at : at + window]) for at in starts}))
        return {"phrases": found}

    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary").alias("text"))
    each = map_texts(rows.where("text is not null"), lambda: apply, "phrases array<binary>")
    each = each.select("item_id", F.explode("phrases").alias("phrase"))
    return each.groupBy("phrase").agg(F.collect_set("item_id").alias("items"))


def count_blocks(phrases: DataFrame) -> int:
    """Blocks of about BLOCK_BYTES that the phrases make."""
    size = phrases.agg(F.sum(F.length("phrase") + 16 * F.size("items"))).first()[0] or 0
    return size // BLOCK_BYTES + 1


def search_block(rows: DataFrame, phrases: Broadcast, finish: Callable, schema: str) -> DataFrame:
    """Index the rows' texts by shards, mark the words inside the phrases and map the outcome by ``finish``.

    It gets the rows as they were, and for each one its words, a flag for each word that is hit by these or earlier
    phrases, and the ids of the items found.
    """

    def apply(rows):
        words = [words_of(row["text"] or b"") for row in rows]
        sizes = np.array([len(w) + 1 for w in words])
        hit, items = np.zeros(int(sizes.sum()), bool), [set(row["items"]) for row in rows]
        for begin, row in zip((np.cumsum(sizes) - sizes).tolist(), rows):
            for start, end in zip(row["edges"][::2], row["edges"][1::2]):
                hit[begin + start : begin + end] = True
        mark_occurrences(words, phrases.value, hit, items)
        return finish(rows, words, [h[:-1] for h in np.split(hit, np.cumsum(sizes)[:-1])], items)

    return map_texts(rows, lambda: apply, schema, len(rows.columns) - 1)


def edges_of(hit: np.ndarray) -> np.ndarray:
    """Start and end of every run of marked words, one after the other."""
    return np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))


def search_benchmark(rows: DataFrame, benchmark: DataFrame, window: int, finish: Callable, schema: str) -> DataFrame:
    """Search all phrases of a benchmark in ``rows``, whose last column is ``text``; see :func:`search_block`.

    Phrases are built by tasks. The driver and the workers hold one block of them at a time: a benchmark of more
    blocks takes one pass over the texts for each, and the marks of a pass are written with the texts for the next.
    """
    sc = rows.sparkSession.sparkContext
    found = "struct<text: binary, edges: array<int>, items: array<string>>"
    nothing = F.struct("text", F.array().cast("array<int>").alias("edges"), F.array().cast("array<string>").alias("items"))
    rows = rows.select(*rows.columns[:-1], nothing.alias("marked"))

    def keep(rows, words, hits, items):
        marks = zip(rows, hits, items)
        return {"marked": [{"text": r["text"], "edges": edges_of(h).tolist(), "items": list(i)} for r, h, i in marks]}

    phrases = cut_lineage(benchmark_phrases(benchmark, window))
    n = count_blocks(phrases)
    for place in range(n):
        block = phrases.where(F.pmod(F.xxhash64("phrase"), F.lit(n)) == place)
        sent = sc.broadcast(Phrases.of([(bytes(r.phrase), r["items"]) for r in block.collect()], window))
        if place == n - 1:
            return search_block(rows, sent, finish, schema)
        rows = cut_lineage(search_block(rows, sent, keep, f"marked {found}"))
        sent.destroy()


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_hit, item_ids``: words inside benchmark windows, and the items these come from.

    A window is ``window`` consecutive words of an item, or the whole of a shorter item. An item without
    words or text matches nothing; an item without id counts as hit but is not listed.
    """

    def count(rows, words, hits, items):
        return {
            "n_words": [len(w) for w in words],
            "n_hit": [int(h.sum()) for h in hits],
            "item_ids": [sorted(i) for i in items],
        }

    return search_benchmark(id_and_text(docs), benchmark, window, count, "n_words long, n_hit long, item_ids array<string>")


def cut_words(text: bytes, hit: np.ndarray) -> bytes:
    """The text without its marked words and what stands between two of them."""
    edges = edges_of(hit)
    if not len(edges):
        return text
    words = [m.span() for m in WORD.finditer(text)]
    parts, at = [], 0
    for start, end in edges.reshape(-1, 2).tolist():
        parts.append(text[at : words[start][0]])
        at = words[end - 1][1]
    return b"".join([*parts, text[at:]])


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents with every benchmark passage cut from ``text``; all other columns and rows stay as they are."""

    def cut(rows, words, hits, items):
        texts = [row["text"] for row in rows]
        return {"clean": [t if t is None else cut_words(t, h).decode() for t, h in zip(texts, hits)]}

    # Other columns travel under names of their own, whatever they are called.
    others = {c: f"other{i}" for i, c in enumerate(docs.columns) if c != "text"}
    rows = docs.select(*(F.col(f"`{c}`").alias(name) for c, name in others.items()), F.col("text").cast("binary").alias("text"))
    cleaned = search_benchmark(rows, benchmark, window, cut, "clean string")
    return cleaned.select(*(F.col(others.get(c, "clean")).alias(c) for c in docs.columns))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats a benchmark, to keep test questions out of training text."""
    found = find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
