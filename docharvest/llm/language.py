"""Language identification in two steps: the language family first, then the languages within it.

Texts become hashed counts of letter trigrams. One linear support vector machine per family tells it from
the others; within the chosen family, one machine per pair of languages votes. All machines are trained in
numpy on a bounded sample of labelled texts; predictions run in the tasks and see nothing but the text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docharvest.llm.common import LETTER_BYTES, id_and_text, map_texts, read_table

# Families of closely related languages; a language not named here is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ca", "ro", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "bg", "pl", "cs", "sk", "sl", "hr", "sr", "mk"),
    "uralic": ("fi", "et", "hu"),
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}
# Labelled texts that training takes from each language at most.
SAMPLE_PER_LANGUAGE = 500
# Hashed trigrams, a power of two.
BUCKETS = 1 << 12
UNDETERMINED = "und"

LETTER = regex.compile(r"\p{L}")


def trigram_profile(text: bytes) -> np.ndarray:
    """Square roots of hashed trigram counts, scaled to length one."""
    b = np.frombuffer(b" " + text.translate(LETTER_BYTES) + b" ", np.uint8).astype(np.uint32)
    grams = b[:-2] << 16 | b[1:-1] << 8 | b[2:]
    hashed = (grams[grams & 0xFFFF != 0x2020] * np.uint32(0x9E3779B1)) >> np.uint32(20)
    counts = np.sqrt(np.bincount(hashed, minlength=BUCKETS)).astype(np.float32)
    return counts / max(float(np.linalg.norm(counts)), 1e-9)


@dataclass
class LinearSVM:
    """A linear support vector machine: ``profiles @ weights + bias`` is positive for the first class."""

    weights: np.ndarray
    bias: float

    @classmethod
    def train(cls, x: np.ndarray, first: np.ndarray, penalty: float = 1e-4, steps: int = 400) -> LinearSVM:
        """Minimise the squared hinge loss by accelerated gradient steps; both classes weigh the same."""
        y = np.where(first, 1.0, -1.0).astype(np.float32)
        weight = np.where(first, 0.5 / max(first.sum(), 1), 0.5 / max((~first).sum(), 1)).astype(np.float32)
        x = np.hstack([x, np.ones((len(x), 1), np.float32)])
        w = ahead = np.zeros(x.shape[1], np.float32)
        for step in range(1, steps + 1):
            slack = np.maximum(0, 1 - y * (x @ ahead))
            new = ahead - (penalty * ahead - 2 * x.T @ (weight * y * slack)) / (4 + penalty)
            ahead, w = new + (step - 1) / (step + 2) * (new - w), new
        return cls(w[:-1], float(w[-1]))


@dataclass
class LanguageModel:
    """Family machines and, by pair of languages of one family, the machines that separate them."""

    families: dict[str, list[str]] = field(default_factory=dict)
    by_family: dict[str, LinearSVM] = field(default_factory=dict)
    by_pair: dict[tuple[str, str], LinearSVM] = field(default_factory=dict)

    @classmethod
    def train(cls, profiles: np.ndarray, langs: list[str]) -> LanguageModel:
        model, lang = cls(), np.array(langs, dtype=object)
        for code in sorted(set(langs)):
            model.families.setdefault(FAMILY_OF.get(code, code), []).append(code)
        if len(model.families) > 1:
            for family, codes in model.families.items():
                model.by_family[family] = LinearSVM.train(profiles, np.isin(lang, codes))
        for codes in model.families.values():
            for a, b in combinations(codes, 2):
                rows = np.isin(lang, [a, b])
                model.by_pair[a, b] = LinearSVM.train(profiles[rows], lang[rows] == a)
        return model

    def predict(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language of each profile and a score from 0 to 1: the share of the family times that of the language."""
        chance = lambda svm: 1 / (1 + np.exp(-4 * np.clip(profiles @ svm.weights + svm.bias, -10, 10)))
        names = list(self.families)
        family = np.ones((len(profiles), len(names)))
        for i, name in enumerate(names):
            if name in self.by_family:
                family[:, i] = chance(self.by_family[name])
        family /= family.sum(axis=1, keepdims=True)
        codes, scores = [], []
        for i, name in enumerate(names):
            members = self.families[name]
            share = np.full((len(profiles), len(members)), 1.0 if len(members) == 1 else 0.0)
            for a, b in combinations(range(len(members)), 2):
                first = chance(self.by_pair[members[a], members[b]])
                share[:, a] += first
                share[:, b] += 1 - first
            share /= share.sum(axis=1, keepdims=True)
            codes.append(np.array(members, dtype=object)[share.argmax(axis=1)])
            scores.append(share.max(axis=1) * family[:, i])
        best, rows = family.argmax(axis=1), np.arange(len(profiles))
        return np.stack(codes, 1)[rows, best], np.stack(scores, 1)[rows, best]


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Train on ``doc_id, text, lang``: at most SAMPLE_PER_LANGUAGE texts of each language.

    The sample is the texts with the lowest hashes of their ids. How low these are follows from the number of
    texts, so hardly more than the sample leaves the tasks that read it. Profiles are computed in the tasks, so
    the driver gets a few kilobytes a text.
    """
    usable = labelled.where("lang is not null and text is not null").where(F.col("text").rlike(r"\p{L}"))
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel.train(np.zeros((0, BUCKETS), np.float32), [])
    # Twice the sample, so that chance leaves none short; the window then takes the lowest.
    highest = {lang: int(min(1, 2 * SAMPLE_PER_LANGUAGE / n) * (2**64 - 1)) - 2**63 for lang, n in sizes.items()}
    limit = F.create_map(*(F.lit(x) for pair in highest.items() for x in pair))
    low = usable.withColumn("place", F.xxhash64("doc_id")).where(F.col("place") <= limit[F.col("lang")])
    lowest = Window.partitionBy("lang").orderBy("place", "doc_id")
    chosen = low.withColumn("place", F.row_number().over(lowest)).where(F.col("place") <= SAMPLE_PER_LANGUAGE)
    rows = chosen.select("lang", F.col("text").cast("binary").alias("text"))
    profile = lambda texts: {"profile": [trigram_profile(t).astype(np.float16).tobytes() for t in texts]}
    table = map_texts(rows, lambda: profile, "profile binary").toArrow()
    profiles = np.frombuffer(b"".join(table["profile"].to_pylist()), np.float16).astype(np.float32)
    return LanguageModel.train(profiles.reshape(-1, BUCKETS), table["lang"].to_pylist())


def predictor(model: LanguageModel) -> Callable[[list[bytes]], dict]:
    def apply(texts):
        langs, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        rows = [i for i, t in enumerate(texts) if LETTER.search(t.decode())] if model.families else []
        for at in range(0, len(rows), 256):
            some = rows[at : at + 256]
            for i, lang, score in zip(some, *model.predict(np.stack([trigram_profile(texts[i]) for i in some]))):
                langs[i], scores[i] = lang, float(score)
        return {"lang_pred": langs, "score": scores}

    return apply


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` of every text.

    A text that is null or has no letter is ``und`` with score 0, as is every text if nothing was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(id_and_text(docs), lambda: predictor(shared.value), "lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents, learned from three quarters of them; the rest measures the accuracy."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train_language_model(docs.where(~F.coalesce(held_out, F.lit(False))))
    found = identify_languages(docs, model)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
