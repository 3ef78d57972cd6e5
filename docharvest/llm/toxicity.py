"""Toxicity by compression distance with zstandard dictionaries.

One dictionary holds word beginnings and words that mark toxic texts, followed by the content of the other,
the commonest words of ordinary texts. A text is cut into windows of words and every window is compressed
with both: what the toxic dictionary saves beyond the ordinary one measures how toxic the window reads. A
logistic curve over these savings, with its threshold set where precision and recall balance best on
labelled texts, turns them into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import zstandard as zstd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docharvest.llm.common import LETTER_BYTES, id_and_text, map_texts, read_table
from docharvest.session import cut_lineage

# Labelled texts of each class that training takes at most.
SAMPLE_PER_CLASS = 2000
WINDOW_WORDS = 16
ORDINARY_WORDS = 200
# A toxic segment is in so many toxic texts at least, so many times likelier there than in ordinary ones, and its
# log-likelihood ratio, which tells how far chance explains that, reaches the last value.
LEAST_TEXTS, LEAST_RATIO, SIGNIFICANT = 4, 6, 20.0
BEGINNINGS = (5, 6, 7, 8)


def plain_words(text: bytes) -> list[bytes]:
    return text.translate(LETTER_BYTES).split()


def segments(text: bytes) -> set[bytes]:
    """The distinct words of a text and their beginnings, each after a space."""
    found = set()
    for word in set(plain_words(text)):
        found.add(b" " + word[:64] + b" ")
        found.update(b" " + word[:n] for n in BEGINNINGS if len(word) > n)
    return found


def windows(text: bytes) -> Iterator[bytes]:
    words = plain_words(text)
    for at in range(0, len(words), WINDOW_WORDS):
        yield b" " + b" ".join(words[at : at + WINDOW_WORDS]) + b" "


def compressor(content: bytes) -> zstd.ZstdCompressor:
    """Compresses short windows against a dictionary, without headers, by thorough search for long matches."""
    params = zstd.ZstdCompressionParameters(
        strategy=zstd.STRATEGY_LAZY2,
        window_log=15,
        chain_log=15,
        hash_log=15,
        search_log=6,
        min_match=6,
        target_length=64,
        format=zstd.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=0,
        write_checksum=0,
        write_dict_id=0,
    )
    dictionary = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstd.ZstdCompressor(dict_data=dictionary, compression_params=params)


def savings(texts: list[bytes], toxic: bytes, ordinary: bytes) -> np.ndarray:
    """What the toxic dictionary saves on the windows of each text: largest, three largest, sum, and sum by length."""
    by_toxic, by_ordinary = compressor(toxic + ordinary).compress, compressor(ordinary).compress
    rows = np.zeros((len(texts), 4))
    for row, text in zip(rows, texts):
        saved = [len(by_ordinary(w)) - len(by_toxic(w)) for w in windows(text)]
        saved = np.sort(np.maximum(np.array(saved or [0]), 0))[::-1]
        row[:] = saved[0], saved[:3].sum(), np.log1p(saved.sum()), saved.sum() / np.sqrt(len(saved))
    return rows


@dataclass
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        if not self.toxic:
            return np.zeros(len(texts))
        return 1 / (1 + np.exp(-np.clip(savings(texts, self.toxic, self.ordinary) @ self.weights + self.bias, -30, 30)))


def marks_toxic(toxic: int, ordinary: int) -> Column:
    """Whether a segment is in more toxic texts than chance explains, given the number of texts of each class."""
    a, b, share = F.col("toxic"), F.col("ordinary"), toxic / (toxic + ordinary)
    part = lambda n, expected: F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)
    ratio = 2 * (part(a, (a + b) * share) + part(b, (a + b) * (1 - share)))
    likelier = a / toxic > LEAST_RATIO * (b + 1) / max(ordinary, 1)
    return (a >= LEAST_TEXTS) & likelier & ((ratio >= SIGNIFICANT) | F.lit(not ordinary))


def toxic_content(found: list) -> bytes:
    """Segments that mark toxic texts, the most frequent last; none lies inside another."""
    marks: list[bytes] = []
    for r in sorted(found, key=lambda r: (-r["toxic"], len(r["segment"]), bytes(r["segment"]))):
        segment = bytes(r["segment"])
        if not any(m in segment or segment in m for m in marks):
            marks.append(segment)
    return b"".join(reversed(marks))


def fit_scores(x: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression by Newton steps, shifted so that 0.5 lies where the F1 measure is highest."""
    scale = x.std(axis=0) + 1e-9
    z = np.hstack([x / scale, np.ones((len(x), 1))])
    w = np.zeros(z.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        hessian = (z * (p * (1 - p))[:, None]).T @ z + 0.1 * np.eye(len(w))
        w = w - np.linalg.solve(hessian, z.T @ (p - toxic) + 0.1 * w)
    margin = z @ w
    order = np.argsort(-margin, kind="stable")
    hits = np.cumsum(toxic[order])
    f1 = 2 * hits / (np.arange(1, len(x) + 1) + toxic.sum())
    last = np.append(margin[order][1:] != margin[order][:-1], True)
    best = int(np.argmax(np.where(last, f1, 0)))
    below = margin[order][best + 1] if best + 1 < len(x) else margin[order][best] - 1
    return w[:-1] / scale, float(w[-1] - (margin[order][best] + below) / 2)


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on the texts of ``docs`` that ``labels`` marks (``doc_id, toxic``), at most SAMPLE_PER_CLASS of each class.

    The sample is the rows with the lowest hashes of their ids. Without toxic texts the model scores everything 0.
    """
    lowest = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
    marked = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic").distinct()
    chosen = marked.withColumn("place", F.row_number().over(lowest)).where(F.col("place") <= SAMPLE_PER_CLASS)
    texts = docs.where("text is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
    # At most two times SAMPLE_PER_CLASS ids, so they are broadcast.
    sample = texts.join(F.broadcast(chosen.select("doc_id", "toxic")), "doc_id").select("toxic", "text")
    found = map_texts(sample, lambda: lambda t: {"segments": [list(segments(x)) for x in t]}, "segments array<binary>")
    sizes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not sizes.get(1):
        return ToxicityModel(b"", b"", np.zeros(4), 0.0)
    each = found.select("toxic", F.explode("segments").alias("segment")).groupBy("segment")
    both = each.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary"))
    both = cut_lineage(both.where(F.greatest("toxic", "ordinary") >= LEAST_TEXTS))
    most = both.where(F.expr("endswith(segment, X'20')")).orderBy(F.desc("ordinary"), "segment").limit(ORDINARY_WORDS)
    ordinary = b"".join(bytes(r["segment"]) for r in reversed(most.collect())) + b" " * 8
    toxic = toxic_content(both.where(marks_toxic(sizes[1], sizes.get(0, 0))).collect())
    if not toxic:
        return ToxicityModel(b"", ordinary, np.zeros(4), 0.0)
    saved = lambda t: {"saved": savings(t, toxic, ordinary).tolist()}
    table = map_texts(sample, lambda: saved, "saved array<double>").toArrow()
    x, y = np.array(table["saved"].to_pylist()), np.array(table["toxic"].to_pylist(), float)
    return ToxicityModel(toxic, ordinary, *fit_scores(x, y))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, predicted`` of every text: 0 to 1, and whether the score reaches 0.5."""
    scored = map_texts(id_and_text(docs), lambda: lambda t: {"score": model.scores(t).tolist()}, "score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labelled ones; the rest measures the accuracy."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = train_toxicity_model(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
