"""Near-duplicate documents by SimHash fingerprints and bit-sliced comparison.

Fingerprints that differ in few bits agree in at least two of ``radius + 2`` groups of bits, so they share a
bucket for one of the pairs of groups. A bucket with very many fingerprints is divided again in the same way
over its free bits, which loses no pair, until buckets are small.

Inside buckets, fingerprints lie as vertical bit planes: one long integer for each of the 64 bits, with a bit
for every fingerprint. A plane is compared with itself shifted by k places, which compares all fingerprints
with the k-th next one at once. Carry-save counters add up the differences, and a shift is abandoned as soon as
every pair exceeds the radius. Equal fingerprints are one row throughout.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docharvest.llm.common import id_and_text, lower_words, map_texts, read_table
from docharvest.llm.near_duplicates import connected_components
from docharvest.session import cut_lineage

BITS, SEED = 64, 42
SHINGLE_WORDS, RADIUS = 3, 2
# Fingerprints of a bucket beyond which it is divided again.
MOST = 4096


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """Bits set in over half the hashes of the text's shingles, repeats included; 0 for a text without words."""
    words = lower_words(text)
    if len(words) > size:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    else:
        shingles = iter([b" ".join(words)] if words else [])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 4096):
        rows = hashes[at : at + 4096].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` of every document, the fingerprint as a signed 64-bit integer."""
    start = lambda: lambda texts: {"fingerprint": [fingerprint(t, size) for t in texts]}
    return map_texts(id_and_text(docs), start, "fingerprint long")


def finer_masks(mask: int, radius: int) -> list[int]:
    """Masks with two more groups of bits than ``mask``; two fingerprints within the radius agree under one of them."""
    free = [bit for bit in range(BITS) if not mask >> bit & 1]
    groups = [sum(1 << int(bit) for bit in part) for part in np.array_split(free, radius + 2)]
    return [mask | a | b for a, b in combinations(groups, 2)]


def signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def bucketed(prints: DataFrame, radius: int, most: int = MOST) -> DataFrame:
    """``members``: buckets of two to ``most`` fingerprints that hold every pair within the radius."""
    masks, found = [0], []
    rows = prints.withColumn("mask", F.lit(0).cast("long"))
    while True:
        finer = {mask: finer_masks(mask, radius) for mask in masks}
        choices = F.create_map(*(
            part for mask, next_masks in finer.items()
            for part in (F.lit(signed(mask)).cast("long"), F.array(*(F.lit(signed(m)).cast("long") for m in next_masks)))
        ))
        rows = rows.withColumn("mask", F.explode(choices[F.col("mask")]))
        rows = rows.withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask")))
        masks = sorted({m for next_masks in finer.values() for m in next_masks})
        sizes = rows.groupBy("mask", "value").agg(F.count("*").alias("n"))
        large = cut_lineage(sizes.where(F.col("n") > most).drop("n"))
        last = BITS - min(m.bit_count() for m in masks) <= np.log2(most) or large.isEmpty()
        small = rows if last else rows.join(large, ["mask", "value"], "left_anti")
        members = F.collect_list(F.struct("fingerprint", "node")).alias("members")
        found.append(small.groupBy("mask", "value").agg(members).where(F.size("members") > 1).select("members"))
        if last:
            break
        rows = cut_lineage(rows.join(large, ["mask", "value"], "left_semi").drop("value"))
    buckets = found[0]
    for more in found[1:]:
        buckets = buckets.union(more)
    return buckets


def bit_planes(prints: np.ndarray) -> list[int]:
    """One integer for each bit position, whose n-th bit is that bit of the n-th fingerprint."""
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    packed = np.packbits(bits.T, axis=1, bitorder="little")
    return [int.from_bytes(plane.tobytes(), "little") for plane in packed]


def close_pairs(prints: np.ndarray, sizes: list[int], radius: int) -> list[tuple[int, int]]:
    """Places of the pairs within the radius, for fingerprints of buckets of these sizes that follow each other."""
    planes = bit_planes(prints)
    width = radius.bit_length()
    # Counters start so high that one difference more than the radius overflows them.
    start = (1 << width) - 1 - radius
    edges = np.ones(len(prints), np.uint8)
    edges[np.cumsum(sizes) - 1] = 0
    # Bit n says that fingerprint n and the k-th next one are in one bucket.
    together = int.from_bytes(np.packbits(edges, bitorder="little").tobytes(), "little")
    pairs, shift = [], 1
    while together:
        counters = [together if start >> j & 1 else 0 for j in range(width)]
        near = together
        for plane in planes:
            carry = (plane ^ plane >> shift) & near
            for j in range(width):
                counters[j], carry = counters[j] ^ carry, counters[j] & carry
            near &= ~carry
            if not near:
                break
        while near:
            lowest = near & -near
            place = lowest.bit_length() - 1
            pairs.append((place, place + shift))
            near ^= lowest
        together &= together >> 1
        shift += 1
    return pairs


def spanning_pairs(n: int, pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The pairs of ``n`` places that join groups not joined before: fewer than ``n``, with the same components."""
    root = list(range(n))

    def top(i):
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    kept = []
    for a, b in pairs:
        x, y = top(a), top(b)
        if x != y:
            root[x] = y
            kept.append((a, b))
    return kept


def linked_nodes(buckets: DataFrame, radius: int) -> DataFrame:
    """``a, b``: links between nodes whose fingerprints differ in ``radius`` bits at most."""

    def apply(rows):
        links = [[] for _ in rows]
        by_size = {}
        for at, members in enumerate(rows):
            by_size.setdefault(len(members).bit_length(), []).append(at)
        # Buckets of like size are compared together, so that few planes are shifted further than most need.
        for places in by_size.values():
            sizes = [len(rows[at]) for at in places]
            owner = np.repeat(places, sizes)
            members = [m for at in places for m in rows[at]]
            prints = np.array([m["fingerprint"] for m in members], "<i8")
            for a, b in spanning_pairs(len(prints), close_pairs(prints, sizes, radius)):
                links[owner[a]].append({"a": members[a]["node"], "b": members[b]["node"]})
        return {"links": links}

    found = map_texts(buckets, lambda: apply, "links array<struct<a: long, b: long>>", carry=0)
    return found.select(F.inline("links")).distinct()


def simhash_groups(docs: DataFrame, radius: int = RADIUS, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document; the fingerprint has 16 lowercase hex digits.

    Documents whose fingerprints differ in ``radius`` bits at most are linked, and ``component_id`` is the
    smallest id that links lead to. Null and blank texts have the fingerprint zero and are linked like any
    other. A row without an id has a fingerprint and no component. Repeated rows stay repeated.
    """
    signed_docs = cut_lineage(fingerprints(docs, size))
    prints = signed_docs.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    prints = cut_lineage(prints)
    roots = connected_components(linked_nodes(bucketed(prints, radius), radius))
    groups = prints.join(roots, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component_id"))
    found = signed_docs.join(groups, "fingerprint", "left")
    return found.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def document_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of documents with close fingerprints."""
    return simhash_groups(read_table(spark, folder, "documents"))
