"""Near-duplicate documents by circulant MinHash, banding and exact comparison.

Two permutations make the whole signature. The first scatters the word shingles over 32 bits; the second,
shifted circularly by one more place for each coordinate, orders them, and the smallest value is the
coordinate. Bands of coordinates put similar documents into common buckets, and pairs are then compared on
their full shingle sets.

Equal sets are one document here. A bucket is never expanded into all its pairs. Each member is first compared
with the bucket centre it meets most often. Where a bucket then still holds several components, the members
outside its main component are compared with the rest, some at a time, until one component or none of them is
left, so no link is lost to a bucket's size. A pair's texts are fetched only if the parities of their shingle
counts leave the similarity possible: odd counts that differ are shingles that only one of the two has.
"""

from __future__ import annotations

import hashlib
import math
from functools import lru_cache, partial

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docharvest.llm.common import id_and_text, lower_words, map_texts, read_table
from docharvest.session import cut_lineage

SHINGLE_WORDS = 3
SIMILAR_PERCENT = 85
# Coordinates of a band, and how rarely a pair of the least similarity may share no bucket.
BAND_SIZE, MISSED = 6, 2.5e-6
# Centres that a bucket's members are compared with in the second round; each later round takes GROWTH times as many.
CENTRES, GROWTH = 256, 8
# Hash classes whose shingle counts are kept as odd or even, packed into 64-bit words.
PARITY_BITS = 1024
# Odd multipliers of the word positions in a shingle and of the second permutation.
PLACES = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5], np.uint64
)
SPREAD, MIX = np.uint32(0x9E3779B1), np.uint32(0x85EBCA77)


def bands_for(percent: int) -> int:
    """Bands that a pair of this similarity needs to share a bucket, but for MISSED of all pairs."""
    return math.ceil(math.log(MISSED) / math.log1p(-min((percent / 100) ** BAND_SIZE, 1 - 1e-9)))


def shingles(text: bytes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct shingles of ``size`` words, len(PLACES) at most, as sorted 64-bit hashes.

    A text of fewer words makes one shingle, one without words none.
    """
    words = lower_words(text)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    if len(words) < size:
        return (hashes * PLACES[: len(words)]).sum(keepdims=True) + np.uint64(len(words)) if words else hashes
    n = len(words) - size + 1
    mixed = sum(hashes[i : i + n] * PLACES[i] for i in range(size))
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def signature(found: np.ndarray, length: int) -> np.ndarray:
    """The coordinates of a shingle set: the second permutation of the scattered set, shifted for each."""
    shifts = (np.arange(length, dtype=np.uint32) * SPREAD)[:, None]
    least = np.full(length, 0xFFFFFFFF, np.uint32)
    scattered = (found * PLACES[0] >> np.uint64(32)).astype(np.uint32) * SPREAD
    for at in range(0, len(found), 1024):
        values = scattered[at : at + 1024] + shifts
        values ^= values >> np.uint32(15)
        values *= MIX
        np.minimum(least, values.min(axis=1), out=least)
    return least


def band_keys(found: np.ndarray, n: int) -> list[int]:
    bands = signature(found, n * BAND_SIZE).reshape(n, BAND_SIZE)
    return [xxhash.xxh64_intdigest(band.tobytes(), seed=i) - (1 << 63) for i, band in enumerate(bands)]


def parities(found: np.ndarray) -> list[int]:
    """Whether each hash class holds an odd number of the shingles, one bit a class."""
    classes = (found * PLACES[1] >> np.uint64(32)).astype(np.int64) % PARITY_BITS
    return np.packbits(np.bincount(classes, minlength=PARITY_BITS) & 1).view(np.int64).tolist()


def signed_documents(docs: DataFrame, percent: int, size: int) -> DataFrame:
    """``doc_id, n_shingles, set_key, bands, odd``; the key is equal for equal sets and null for empty ones."""

    n_bands = bands_for(percent)

    def apply(texts):
        sets = [shingles(t, size) for t in texts]
        return {
            "n_shingles": [len(s) for s in sets],
            "set_key": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
            "bands": [band_keys(s, n_bands) if len(s) else [] for s in sets],
            "odd": [parities(s) if len(s) else [] for s in sets],
        }

    columns = "n_shingles long, set_key binary, bands array<long>, odd array<long>"
    return map_texts(id_and_text(docs), lambda: apply, columns)


def possible(a: str, b: str, percent: int) -> Column:
    """Whether two profiles (``n_shingles, odd``) allow the similarity; never false for a pair that has it."""
    words = range(PARITY_BITS // 64)
    apart = sum(F.bit_count(F.col(f"{a}.odd")[i].bitwiseXOR(F.col(f"{b}.odd")[i])) for i in words)
    return (100 - percent) * (F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")) >= (100 + percent) * apart


def linked_pairs(pairs: DataFrame, texts: DataFrame, percent: int, size: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets share at least ``percent`` of their union."""

    def start():
        known = lru_cache(maxsize=64)(partial(shingles, size=size))

        def apply(rows):
            linked = []
            for row in rows:
                x, y = known(row["x"]), known(row["y"])
                common = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * common >= percent * (len(x) + len(y) - common))
            return {"linked": linked}

        return apply

    side = lambda key, name: texts.select(F.col("doc_id").alias(key), F.col("text").alias(name))
    both = pairs.join(side("a", "x"), "a").join(side("b", "y"), "b")
    rows = both.select("a", "b", F.struct("x", "y").alias("texts"))
    return map_texts(rows, start, "linked boolean", carry=2).where("linked").select("a", "b")


def are_stars(links: DataFrame) -> bool:
    """Whether no node of the links ``a, b`` has two links to a smaller node, or links in both directions."""
    ends = links.selectExpr("stack(2, a, 1, b, 0) as (node, up)")
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("n"))
    return nodes.where("up > 1 or (up = 1 and n > 1)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` of every node of the links ``a, b``: the smallest node reachable.

    Alternates large stars and small stars until the links are stars around their roots. A node with very
    many links costs one row a link and no more, and each step is written, so lost executors cost little.
    """
    stars = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not are_stars(stars):
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        stars = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = stars.groupBy("a").agg(F.min("b").alias("m"))
        moved = stars.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        stars = cut_lineage(moved.where("a <> b").distinct())
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(stars.select("b", "b").distinct())


def first_pairs(shared: DataFrame) -> DataFrame:
    """Each document with the bucket centre it meets most often."""
    met = shared.where("doc <> centre").groupBy("doc", "centre").agg(F.count("*").alias("times"))
    best = met.groupBy("doc").agg(F.max(F.struct("times", -F.col("centre"))).alias("best"))
    return best.select((-F.col("best.col2")).alias("a"), F.col("doc").alias("b"))


def split_buckets(left: DataFrame, found: DataFrame) -> DataFrame:
    """The members of buckets that hold several components, with their root and the bucket's most frequent one."""
    rooted = left.join(found.withColumnRenamed("node", "doc"), "doc", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "doc"))
    sizes = rooted.groupBy("bucket", "root").agg(F.count("*").alias("n"))
    most = sizes.groupBy("bucket").agg(F.count("*").alias("roots"), F.max(F.struct("n", "root")).alias("most"))
    split = most.where("roots > 1").select("bucket", F.col("most.root").alias("main"))
    return rooted.join(split, "bucket")


def link_components(distinct: DataFrame, docs: DataFrame, percent: int, size: int) -> DataFrame:
    """``node, root`` of the documents of different sets that are linked, directly or through others."""
    members = distinct.select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("doc"))
    buckets = members.groupBy("bucket").agg(F.min("doc").alias("centre"), F.max("doc").alias("last"))
    shared = cut_lineage(members.join(buckets.where("centre < last").drop("last"), "bucket"))
    wanted = shared.select(F.col("doc").alias("doc_id")).distinct()
    # One text for each id, should the table repeat an id.
    texts = cut_lineage(id_and_text(docs).join(wanted, "doc_id").groupBy("doc_id").agg(F.min("text").alias("text")))
    profile = lambda key, name: distinct.select(F.col("doc_id").alias(key), F.struct("n_shingles", "odd").alias(name))
    first = first_pairs(shared).join(profile("a", "x"), "a").join(profile("b", "y"), "b")
    checked = cut_lineage(first.where(possible("x", "y", percent)).select("a", "b"))
    found = cut_lineage(connected_components(linked_pairs(checked, texts, percent, size)))
    left, most = shared.select("bucket", "doc"), CENTRES
    while True:
        left = cut_lineage(split_buckets(left, found))
        if left.isEmpty():
            return found
        by_doc = Window.partitionBy("bucket").orderBy("doc")
        centres = left.where("root <> main").withColumn("place", F.row_number().over(by_doc))
        centres = centres.where(F.col("place") <= most)
        centres = cut_lineage(centres.select("bucket", F.col("doc").alias("centre"), F.col("root").alias("of")))
        met = left.join(profile("doc", "x"), "doc").join(centres.join(profile("centre", "y"), "centre"), "bucket")
        met = met.where((F.col("root") != F.col("of")) & possible("x", "y", percent))
        pairs = met.select(F.least("doc", "centre").alias("a"), F.greatest("doc", "centre").alias("b")).distinct()
        pairs = cut_lineage(pairs.join(checked, ["a", "b"], "left_anti"))
        new = cut_lineage(linked_pairs(pairs, texts, percent, size))
        if not new.isEmpty():
            stars = found.where("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b"))
            found = cut_lineage(connected_components(stars.union(new)))
        checked = checked.union(pairs)
        compared = centres.select("bucket", F.col("centre").alias("doc"))
        left = left.select("bucket", "doc").join(compared, ["bucket", "doc"], "left_anti")
        most *= GROWTH


def near_duplicates(docs: DataFrame, percent: int = SIMILAR_PERCENT, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document.

    Documents are linked if their sets of shingles of ``size`` words share ``percent`` of their union or more.
    ``component_id`` is the smallest id that links lead to, and the document with that id is kept. Texts that
    are null or without words are linked with nothing. A row without an id is kept and linked with nothing.
    """
    signed = cut_lineage(signed_documents(docs, percent, size))
    usable = signed.where("set_key is not null and doc_id is not null")
    least = usable.groupBy("set_key").agg(F.min(F.struct("doc_id", "n_shingles", "bands", "odd")).alias("first"))
    distinct = cut_lineage(least.select("set_key", "first.*"))
    roots = link_components(distinct, docs, percent, size)
    by_set = distinct.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    by_set = by_set.select("set_key", F.coalesce("root", "doc_id").alias("component_id"))
    found = signed.drop("bands", "odd").join(by_set, "set_key", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of all documents, and which document of each group stays."""
    return near_duplicates(read_table(spark, folder, "documents"))
