"""Repeated passages across and within documents by seed and extend.

Seeds are word n-grams chosen by winnowing: of every window of WINDOW words, the n-gram with the smallest
hash is its anchor. Equal windows choose equal anchors, so documents are joined on anchors, an eighth of all
positions. An anchor that occurs twice or more is then extended both ways to every window that chose it, and
an extension that another text has in an earlier place is a repeat. Overlapping repeats merge into maximal
ones, which are cut from the text.

Exact copies are set aside first. A passage in very many documents costs one row for each, never a pair.
"""

from __future__ import annotations

import hashlib

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docharvest.llm.common import Copy, id_and_text, map_texts, read_table
from docharvest.session import cut_lineage

WINDOW = 20
ANCHOR_WORDS = 6
# A key with more than one in FREQUENT of all rows is joined where its rows lie; there are fewer than FREQUENT such keys.
FREQUENT = 1000
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive words."""
    n = len(hashes) - size + 1
    mixed = np.zeros(max(n, 0), np.uint64)
    for i in range(size if n > 0 else 0):
        mixed = mixed * FACTOR + hashes[i : i + n]
    mixed ^= mixed >> np.uint64(31)
    return mixed * FACTOR


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def chosen_anchors(grams: np.ndarray) -> np.ndarray:
    """For each window, the position of the n-gram with the smallest hash (the first on a tie)."""
    if len(grams) < WINDOW - ANCHOR_WORDS + 1:
        return np.zeros(0, np.int64)
    inside = sliding_window_view(grams, WINDOW - ANCHOR_WORDS + 1)
    return inside.argmin(axis=1) + np.arange(len(inside))


def text_key(words: list[bytes]) -> bytes:
    return hashlib.sha256(b" ".join(words)).digest()


def anchored_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, text_key, anchors, places``: the anchors of every text and where they stand."""

    def apply(texts):
        out = {"n_words": [], "text_key": [], "anchors": [], "places": []}
        for text in texts:
            words = text.split()
            grams = ngram_hashes(word_hashes(words), ANCHOR_WORDS)
            places = np.unique(chosen_anchors(grams))
            out["n_words"].append(len(words))
            out["text_key"].append(text_key(words))
            out["anchors"].append(grams[places].view(np.int64))
            out["places"].append(places)
        return out

    schema = "n_words long, text_key binary, anchors array<long>, places array<int>"
    return map_texts(id_and_text(docs), lambda: apply, schema)


def extended_windows(seeded: DataFrame) -> DataFrame:
    """``doc_id, window, start`` of every window around a seed, once for each document and window."""

    def apply(rows):
        out = {"windows": [], "starts": []}
        for row in rows:
            hashes = word_hashes(row["text"].split())
            owners = chosen_anchors(ngram_hashes(hashes, ANCHOR_WORDS))
            starts = np.flatnonzero(np.isin(owners, row["places"]))
            windows, first = np.unique(ngram_hashes(hashes, WINDOW)[starts], return_index=True)
            out["windows"].append(windows.view(np.int64))
            out["starts"].append(starts[first])
        return out

    rows = seeded.select("doc_id", F.struct("text", "places").alias("seeded"))
    found = map_texts(rows, lambda: apply, "windows array<long>, starts array<int>")
    each = found.select("doc_id", F.explode(F.arrays_zip("windows", "starts")).alias("w"))
    return each.select("doc_id", F.col("w.windows").alias("window"), F.col("w.starts").alias("start"))


def join_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose key is in ``keys``, a written table of one row a key with its number of rows ``n``.

    The most frequent keys, a bounded number, are sent to the rows, so that a passage in a third of all documents
    doesn't put a third of the rows into one task. The other rows are shuffled to their keys.
    """
    total = keys.agg(F.sum("n")).first()[0] or 0
    often = F.col("n") * FREQUENT > total
    frequent = F.broadcast(keys.where(often).drop("n"))
    others = rows.join(frequent.select(key), key, "left_anti").join(keys.where(~often).drop("n"), key)
    return rows.join(frequent, key).unionByName(others)


def repeat_spans(text: bytes, starts: list[int]) -> tuple[list[bytes], np.ndarray]:
    """The words of a text, and the edges of its maximal repeats: given windows and those met earlier in the text."""
    words = text.split()
    windows = ngram_hashes(word_hashes(words), WINDOW)
    again = np.ones(len(windows), bool)
    again[np.unique(windows, return_index=True)[1]] = False
    again[starts] = True
    begin = np.flatnonzero(again)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, begin, 1)
    np.add.at(change, begin + WINDOW, -1)
    covered = np.concatenate([[0], np.cumsum(change[:-1]) > 0, [0]])
    return words, np.flatnonzero(np.diff(covered.astype(np.int8))).reshape(-1, 2)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, spans, kept_words``: maximal repeats as word positions, and the text left without them.

    Every window of WINDOW words is a repeat if its words also start earlier: in a document with a smaller id,
    or earlier in the same one. Rows that share an id count as one document. Null and short texts, and texts
    without an id, stay whole. ``kept_words`` holds the remaining words joined by one space, and is null where
    nothing was removed; ``text_key`` is then their SHA-256.
    """
    copy = Copy(anchored_documents(docs))
    anchored = copy.table
    copies = cut_lineage(anchored.groupBy("text_key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")))
    seen = F.col("doc_id") > F.col("first")
    plain = join_keys(anchored.select("doc_id", "n_words", "text_key"), copies, "text_key")
    plain = cut_lineage(plain.withColumn("copy", F.coalesce(seen, F.lit(False)) & (F.col("n_words") >= WINDOW)))

    anchors = anchored.select("doc_id", F.explode(F.arrays_zip("anchors", "places")).alias("a"))
    anchors = anchors.select("doc_id", F.col("a.anchors").alias("anchor"), F.col("a.places").alias("place"))
    common = cut_lineage(anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"))
    seeds = join_keys(anchors, common, "anchor").groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    seeds = cut_lineage(seeds.join(plain.where("copy").select("doc_id"), "doc_id", "left_anti"))
    copy.remove()
    seeded = cut_lineage(id_and_text(docs).join(seeds, "doc_id"))

    windows = cut_lineage(extended_windows(seeded))
    ends = (F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    first = windows.groupBy("window").agg(*ends, F.count("*").alias("n")).where("first < last").drop("last")
    later = join_keys(windows, cut_lineage(first), "window").where("doc_id > first")
    starts = later.groupBy("doc_id").agg(F.collect_set("start").alias("starts"))

    def cut(rows):
        out = {"text_key": [], "spans": [], "kept_words": []}
        for row in rows:
            words, spans = repeat_spans(row["text"], row["starts"] or [])
            out["text_key"].append(text_key(words))
            out["spans"].append([{"start": a, "end": b} for a, b in spans.tolist()])
            edges = [0, *spans.ravel().tolist(), len(words)]
            kept = [w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]]
            out["kept_words"].append(b" ".join(kept).decode() if len(spans) else None)
        return out

    rows = seeded.join(starts, "doc_id", "left").select("doc_id", F.struct("text", "starts").alias("found"))
    span = "array<struct<start: int, end: int>>"
    found = map_texts(rows, lambda: cut, f"text_key binary, spans {span}, kept_words string")
    found = found.where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_key"])
    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("n_words").cast("int").alias("end")))
    return plain.join(found, ["doc_id", "text_key"], "left").select(
        "doc_id",
        "n_words",
        F.when(F.col("copy"), whole).otherwise(F.coalesce("spans", F.array().cast(span))).alias("spans"),
        F.when(F.col("copy"), F.lit("")).otherwise(F.col("kept_words")).alias("kept_words"),
        "text_key",
    )


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat an earlier passage, and a digest of the words that stay."""
    found = repeated_passages(read_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    digest = F.coalesce(F.sha2(F.col("kept_words").cast("binary"), 256), F.lower(F.hex("text_key")))
    return found.select("doc_id", "n_words", removed.alias("n_removed"), digest.alias("kept_sha256"))
