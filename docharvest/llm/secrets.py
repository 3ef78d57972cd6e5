"""Secrets in texts: fixed patterns, and a character convolutional network for everything else.

Three patterns always count: values assigned to a password or token, access key ids, and long hexadecimal
strings. Every other long token with letters and digits is a candidate as well. A small convolutional
network in numpy reads each candidate in overlapping views, with the characters around it, and the highest score
counts, so a secret is found wherever it stands in a long token. The network is trained on labelled findings,
and its threshold is the highest that still finds nearly all secrets among findings it was not trained on, or lower where that costs no false alarm.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docharvest.llm.common import id_and_text, map_texts, read_table

KINDS = ("assign", "access", "hex", "other")
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

NUMBER = re.compile(r"[0-9]+")
TOKEN = re.compile(r"[A-Za-z0-9+/_.=~-]+")
LEAST_TOKEN = 16
# Characters in a view: before its place in the candidate, from there on, and after the candidate.
BEFORE, INSIDE, AFTER = 16, 40, 4
STEP = INSIDE // 2
RECALL = 0.97
MASK = "[SECRET]"

# Each character as a class: single letters and digits lose their identity, marks that separate keep theirs.
MARKS = " .,:;=/_-+@\"'~<>()"
CLASSES = 5 + len(MARKS)


def encode(text: str) -> np.ndarray:
    kind = lambda c: (
        5 + MARKS.index(c) if c in MARKS else 1 if "a" <= c <= "z" else 2 if "A" <= c <= "Z" else 3 if c.isdigit() else 4
    )
    return np.array([0 if c == "\0" else kind(c) for c in text], np.int64)


def view(text: str, start: int, end: int) -> str:
    """The candidate from ``start`` on and its surroundings, padded to a fixed width."""
    before = text[max(0, start - BEFORE) : start].rjust(BEFORE, "\0")
    return before + text[start : min(end, start + INSIDE)].ljust(INSIDE, "\0") + text[end : end + AFTER].ljust(AFTER, "\0")


def views(text: str, start: int, end: int) -> Iterator[str]:
    """Overlapping views along the whole candidate; the last one ends with it."""
    last = max(start, end - INSIDE)
    return (view(text, at, end) for at in (*range(start, last, STEP), last))


def labelled_findings(n: int = 1200) -> tuple[list[list[str]], np.ndarray]:
    """The views of made-up findings, half of them secrets, written by rule in the shapes that texts hold."""
    rng = random.Random(7)
    some = lambda chars, k: "".join(rng.choices(chars, k=k))
    letters, digits, mixed = string.ascii_lowercase, string.digits, string.ascii_letters + string.digits
    hexadecimal = digits + "abcdef"
    word = lambda: some(letters, rng.randint(2, 9))
    number = lambda most=4: some(digits, rng.randint(1, most))
    secrets = (
        lambda: some(mixed, rng.randint(20, 48)),
        lambda: f"{some(letters, 3)}_{some(mixed, 36)}",
        lambda: f"{some(letters, 2)}-{some(mixed, rng.randint(24, 48))}",
        lambda: f"{some(letters, 4)}-{some(digits, 11)}-{some(mixed, 24)}",
        lambda: f"{some(mixed + '+/', rng.randint(22, 60))}==",
        lambda: ".".join(some(mixed + "-_", rng.randint(20, 40)) for _ in range(3)),
        lambda: f"//{word()}.{word()}.com/{word()}/{word()}/{some(mixed, rng.randint(24, 40))}",
        lambda: "-".join(some(hexadecimal, k) for k in (32, 8, 8)),
    )
    others = (
        lambda: f"{word()}{number()}.{word()}.{rng.choice(['com', 'org', 'net', 'fr', 'de'])}",
        lambda: f"/{word()}/{word()}/{word()}{number()}.{some(letters, 3)}",
        lambda: f"{word()}-{word()}-{word()}-{number()}",
        lambda: f"20{some(digits, 2)}-{some(digits, 2)}-{some(digits, 2)}T{some(digits, 2)}.{some(digits, 2)}.00Z",
        lambda: f"{word()}_{word()}_{word()}{number()}",
        lambda: f"{word()}{word()}{word()}{number(16)}",
        lambda: f"{number(16)}{word()}{word()}",
        lambda: f"{word().title()}{word().title()}{word().title()}{number()}",
        lambda: f"{word()}.{word()}.{number(2)}.{number(2)}.{number(2)}",
        lambda: f"{word().upper()}-{number(8)}-{word().upper()}-{number(8)}",
        lambda: "-".join(some(hexadecimal, k) for k in (8, 4, 4, 4, 12)),
        lambda: f"//{word()}.{word()}.com/{word()}/{number()}/{word()}-{word()}-{word()}-{word()}{number()}.html",
    )
    found, secret = [], np.arange(n) % 2 == 0
    for is_secret in secret:
        token = ""
        while len(token) < LEAST_TOKEN:
            token = rng.choice(secrets if is_secret else others)()
        left = " ".join(word() for _ in range(3)) + rng.choice([" ", " ", ": ", ' "', "=", " (", "\n"])
        text = left + token + rng.choice([" ", ".", ",", '"', "\n"]) + word()
        found.append(list(views(text, len(left), len(left + token))))
    return found, secret.astype(float)


@dataclass
class CharacterNetwork:
    """Convolution over character classes, the largest answer of each filter, and a logistic output."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray
    threshold: float = 0.5

    WIDTH, FILTERS = 6, 24

    @classmethod
    def untrained(cls) -> CharacterNetwork:
        rng = np.random.default_rng(3)
        filters = rng.normal(0, 0.2, (cls.WIDTH, CLASSES, cls.FILTERS))
        return cls(filters, np.zeros(cls.FILTERS), rng.normal(0, 0.2, cls.FILTERS), np.zeros(1))

    def forward(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores, pooled answers and where each filter answered most, for rows of character classes."""
        places = codes.shape[1] - self.WIDTH + 1
        answers = sum(self.filters[i][codes[:, i : i + places]] for i in range(self.WIDTH)) + self.bias
        best = answers.argmax(axis=1)
        pooled = np.maximum(np.take_along_axis(answers, best[:, None], 1)[:, 0], 0)
        return 1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.offset, -30, 30))), pooled, best

    def fit(self, codes: np.ndarray, y: np.ndarray, epochs: int = 40, rate: float = 0.01) -> None:
        """Adam steps on the logistic loss, in batches of 64."""
        names = ("filters", "bias", "weights", "offset")
        moments = {k: [np.zeros_like(getattr(self, k)), np.zeros_like(getattr(self, k))] for k in names}
        rng, step = np.random.default_rng(5), 0
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(y)), max(1, len(y) // 64)):
                step += 1
                scores, pooled, best = self.forward(codes[rows])
                wrong = (scores - y[rows]) / len(rows)
                back = wrong[:, None] * self.weights * (pooled > 0)
                filters = np.zeros_like(self.filters)
                for i in range(self.WIDTH):
                    seen = np.take_along_axis(codes[rows], best + i, 1)
                    np.add.at(filters[i], (seen, np.arange(self.FILTERS)), back)
                slopes = {"filters": filters, "bias": back.sum(0), "weights": pooled.T @ wrong, "offset": wrong.sum(keepdims=True)}
                for name, slope in slopes.items():
                    first, second = moments[name]
                    first += 0.1 * (slope - first)
                    second += 0.001 * (slope**2 - second)
                    change = first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
                    setattr(self, name, getattr(self, name) - rate * change)

    def highest_scores(self, findings: Iterable[Iterable[str]], n: int) -> np.ndarray:
        """The highest score among the views of each of the ``n`` findings."""
        highest = np.zeros(n)
        rows = ((i, v) for i, found in enumerate(findings) for v in found)
        while part := list(islice(rows, 256)):
            scores = self.forward(np.stack([encode(v) for _, v in part]))[0]
            np.maximum.at(highest, [i for i, _ in part], scores)
        return highest


@lru_cache(maxsize=1)
def trained_network() -> CharacterNetwork:
    """Trained on three quarters of the labelled findings; the rest, scored as texts are, sets the threshold.

    A secret may fill only the end of its token, so training takes its last view, and all views of what is none.

    The highest threshold that keeps RECALL bounds it. Below that it lies halfway, in log odds, to the best
    score of what is no secret, so that unusual secrets are found too.
    """
    found, secret = labelled_findings()
    cut = len(found) * 3 // 4
    rows = [(encode(v), y) for seen, y in zip(found[:cut], secret) for v in (seen[-1:] if y else seen)]
    network = CharacterNetwork.untrained()
    network.fit(np.stack([codes for codes, _ in rows]), np.array([y for _, y in rows]))
    odds = lambda score: np.log(score / (1 - score + 1e-12) + 1e-12)
    scores, rest = network.highest_scores(found[cut:], len(found) - cut), secret[cut:]
    highest = np.quantile(scores[rest == 1], 1 - RECALL, method="lower")
    below = min(highest, scores[rest == 0].max())
    network.threshold = float(1 / (1 + np.exp(-(odds(highest) + odds(below)) / 2)))
    return network


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Matches of the three fixed patterns as start, end and kind."""
    spans = [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    if "AKIA" in text:
        spans += [(m.start(), m.end(), "access") for m in ACCESS_KEY.finditer(text)]
    if "=" in text or ":" in text:
        spans += [(m.start(), m.end(), "assign") for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def candidates(text: str, known: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """Long tokens with letters and digits, unless patterns have found all of their digits."""
    found, at, first = [], 0, 0
    for number in NUMBER.finditer(text):
        start = number.start()
        if start < at:
            continue
        low = start
        while low > at and (back := TOKEN.match(text[max(at, low - 64) : low][::-1])):
            low -= back.end()
            if back.end() < 64:
                break
        at = TOKEN.match(text, start).end()
        while first < len(known) and known[first][1] <= low:
            first += 1
        if at - low >= LEAST_TOKEN and re.search("[A-Za-z]", text[low:at]) and has_more_digits(text, low, at, known, first):
            found.append((low, at))
    return found


def has_more_digits(text: str, start: int, end: int, known: list[tuple[int, int, str]], first: int) -> bool:
    """Whether the token has digits outside the known spans, of which those before ``first`` end before it."""
    while first < len(known) and known[first][0] < end:
        if NUMBER.search(text, start, max(start, known[first][0])):
            return True
        start, first = max(start, known[first][1]), first + 1
    return bool(NUMBER.search(text, start, end))


def find_in_texts(texts: list[str], network: CharacterNetwork) -> list[list[tuple[int, int, str]]]:
    """All secrets of each text: pattern matches, and candidates that the network takes for secrets."""
    spans = [pattern_spans(t) for t in texts]
    places = [(i, a, b) for i, t in enumerate(texts) for a, b in candidates(t, spans[i])]
    scores = network.highest_scores((views(texts[i], a, b) for i, a, b in places), len(places))
    for (i, a, b), score in zip(places, scores):
        if score >= network.threshold:
            spans[i].append((a, b, "other"))
    return [sorted(s, key=lambda x: (x[0], KINDS.index(x[2]))) for s in spans]


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, secrets``: kind, start and end (in code points, end exclusive) of every secret of every text."""
    network = trained_network()

    def apply(texts):
        spans = find_in_texts([t.decode() for t in texts], network)
        return {"secrets": [[{"kind": k, "start": a, "end": b} for a, b, k in s] for s in spans]}

    return map_texts(id_and_text(docs), lambda: apply, "secrets array<struct<kind: string, start: int, end: int>>")


def mask(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with every secret, or run of overlapping ones, replaced by MASK."""
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The documents with secrets in ``text`` masked; all other columns and rows stay as they are."""
    network = trained_network()

    def apply(texts):
        given = [(t or b"").decode() for t in texts]
        masked = [mask(t, s) for t, s in zip(given, find_in_texts(given, network))]
        return {"masked": [None if t is None else m for t, m in zip(texts, masked)]}

    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    masked = map_texts(docs.select(*others, F.col("text").cast("binary")), lambda: apply, "masked string", len(others))
    return masked.withColumnRenamed("masked", "text").select(*docs.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of all documents: how many of each fixed kind, a digest of those, and where all of them stand."""
    found = find_secrets(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    line = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(line(F.filter("secrets", lambda s: s["kind"] != "other")), 256).alias("base_sha256"),
        line(F.col("secrets")).alias("spans"),
    )
