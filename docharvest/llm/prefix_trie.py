"""The prefix trie of conversations, some of which continue the first turns of another one.

A conversation is stored as its own turns; a branch also names a base and a number of turns that it takes from
there. Nothing is rebuilt as text. Each turn has a value, and a sequence of turns has the fingerprint
``sum(value * base ** place)`` modulo a prime. Fingerprints compose like the sequences do: that of a branch is the
product of the base's first turns, followed by the product of its own later turns moved to their new places. The
same composition joins the blocks in which long conversations are added up, so no task needs a whole conversation.

Equal depth and fingerprint make a node. Its members must then also agree in the stored digest of the turn they
end with and in the node above, which proves the whole sequences equal; otherwise all is done again with other
fingerprints. Sizes of subtrees come from sums over members, not from walks through the trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docharvest.session import cut_lineage

# Two primes below 2 ** 31, so that products fit into a long and both remainders together.
PRIMES = (2_147_483_647, 2_147_483_629)
# Turn numbers that are added up in one task, and conversation ids that are joined in one string.
BLOCK, IDS = 1024, 100_000
NODE = ["depth", "print"]


class Powers:
    """Arithmetic on fingerprints, pairs of remainders, for one choice of bases."""

    def __init__(self, attempt: int = 0):
        seeds = (hashlib.sha256(f"{attempt}:{prime}".encode()).digest() for prime in PRIMES)
        self.bases = [int.from_bytes(seed[:4], "big") % (prime - 2) + 2 for seed, prime in zip(seeds, PRIMES)]

    def moved(self, remainder: Column, i: int, places: Column, back: bool = False) -> Column:
        """A remainder times the i-th base to the power ``places`` (or minus that)."""
        prime = PRIMES[i]
        factors = [pow(self.bases[i], -1 if back else 1, prime)]
        while len(factors) < 40:
            factors.append(factors[-1] ** 2 % prime)
        # One array literal, which Spark plans far faster than an expression for each factor.
        needed = F.filter(F.lit(np.array(factors)), lambda _, bit: F.getbit(places, bit) == 1)
        return F.aggregate(needed, remainder % prime, lambda total, factor: total * factor % prime)


def remainders(name: str) -> list[str]:
    return [f"{name}{i}" for i in range(len(PRIMES))]


def packed(name: str) -> Column:
    return reduce(lambda total, c: total * (1 << 31) + F.col(c), remainders(name)[1:], F.col(f"{name}0"))


def summed_turns(turns: DataFrame, powers: Powers) -> DataFrame:
    """Each turn with its place (from 1), digest and bytes, and sums of the turns up to it: ``sum0, sum1, bytes``."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.floor(F.col("turn") / BLOCK).cast("long"), F.lit(-(1 << 62))).alias("block"),
        digest.alias("digest"),
        F.octet_length(text).cast("long").alias("n_bytes"),
    )
    inside = Window.partitionBy("conv_id", "block").orderBy(F.asc_nulls_first("turn"), "digest")
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("place", F.row_number().over(inside).cast("long"))
    names = [*remainders("sum"), "bytes"]
    for i, name in enumerate(remainders("value")):
        value = F.pmod(F.xxhash64("digest", F.lit(i)), F.lit(PRIMES[i] - 1)) + 1
        rows = rows.withColumn(name, powers.moved(value, i, F.col("place")))
        rows = rows.withColumn(f"sum{i}", F.sum(name).over(so_far) % PRIMES[i])
    rows = rows.withColumn("bytes", F.sum("n_bytes").over(so_far))

    blocks = rows.groupBy("conv_id", "block").agg(F.max(F.struct("place", *names)).alias("all"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0)).cast("long")
    blocks = blocks.select("conv_id", "block", "all.*").withColumn("offset", before("place"))
    for i, name in enumerate(remainders("sum")):
        blocks = blocks.withColumn(name, powers.moved(F.col(name), i, F.col("offset")))
    blocks = blocks.select("conv_id", "block", "offset", *(before(c).alias(f"{c}_before") for c in names))

    rows = rows.join(blocks, ["conv_id", "block"])
    at = {"place": F.col("offset") + F.col("place"), "bytes": F.col("bytes_before") + F.col("bytes")}
    for i in range(len(PRIMES)):
        move = lambda c: powers.moved(F.col(c), i, F.col("offset"))
        at[f"sum{i}"] = (F.col(f"sum{i}_before") + move(f"sum{i}")) % PRIMES[i]
        at[f"value{i}"] = move(f"value{i}")
    return rows.select("conv_id", "digest", "n_bytes", *(c.alias(name) for name, c in at.items()))


def composed_paths(turns: DataFrame, branches: DataFrame, powers: Powers) -> DataFrame:
    """One row for every conversation and depth, from 0: fingerprints of its first turns with and without the last.

    ``turns`` are :func:`summed_turns`; ``length`` and ``total`` are turns and bytes of the whole conversation.
    """
    names = [*remainders("sum"), "bytes"]
    own = turns.groupBy("conv_id").agg(F.max("place").alias("own_turns"), F.sum("n_bytes").alias("own_bytes"))
    taken = branches.select("conv_id", "base_id", F.greatest(F.col("head"), F.lit(0)).cast("long").alias("head"))
    bases = own.select(F.col("conv_id").alias("base_id"), F.col("own_turns").alias("base_turns"))
    spec = own.join(taken, "conv_id", "left").join(bases, "base_id", "left")
    spec = spec.withColumn("head", F.coalesce("head", F.lit(0))).withColumn(
        "from_base", F.least("head", F.coalesce("base_turns", F.lit(0)))
    )
    sums = lambda key, place, name: turns.select(
        F.col("conv_id").alias(key), F.col("place").alias(place), *(F.col(c).alias(f"{name}_{c}") for c in names)
    )
    spec = spec.join(sums("base_id", "from_base", "head"), ["base_id", "from_base"], "left")
    spec = spec.join(sums("conv_id", "head", "skip"), ["conv_id", "head"], "left")
    spec = spec.fillna(0, [f"{part}_{c}" for part in ("head", "skip") for c in names])
    later = F.col("own_turns") > F.col("head")
    spec = cut_lineage(spec.withColumns({
        "length": F.col("from_base") + F.when(later, F.col("own_turns") - F.col("head")).otherwise(0),
        "total": F.col("head_bytes") + F.when(later, F.col("own_bytes") - F.col("skip_bytes")).otherwise(0),
    }))

    whole = ["conv_id", "length", "total"]
    columns = [*remainders("sum"), *remainders("value"), "digest", "n_bytes", "bytes"]
    roots = spec.select(
        *whole, F.lit(0).cast("long").alias("depth"),
        *(F.lit(0).cast("long").alias(c) for c in columns[:4]), F.lit(b"").alias("digest"),
        *(F.lit(0).cast("long").alias(c) for c in columns[5:]),
    )
    taking = spec.where("from_base > 0").select("base_id", "from_base", *whole)
    heads = turns.withColumnRenamed("conv_id", "base_id").join(taking, "base_id").where("place <= from_base")
    heads = heads.select(*whole, F.col("place").alias("depth"), *columns)
    tails = turns.join(spec, "conv_id").where("place > head")
    missing = F.col("head") - F.col("from_base")
    moved = {"bytes": F.col("head_bytes") + F.col("bytes") - F.col("skip_bytes")}
    for i, prime in enumerate(PRIMES):
        part = F.pmod(F.col(f"sum{i}") - F.col(f"skip_sum{i}"), F.lit(prime))
        moved[f"sum{i}"] = (F.col(f"head_sum{i}") + powers.moved(part, i, missing, back=True)) % prime
        moved[f"value{i}"] = powers.moved(F.col(f"value{i}"), i, missing, back=True)
    depth = (F.col("place") - missing).alias("depth")
    tails = tails.select(*whole, depth, *(moved.get(c, F.col(c)).alias(c) for c in columns))

    rows = roots.unionByName(heads).unionByName(tails)
    for i, prime in enumerate(PRIMES):
        rows = rows.withColumn(f"above{i}", F.pmod(F.col(f"sum{i}") - F.col(f"value{i}"), F.lit(prime)))
    return rows.select(
        *whole, "depth", packed("sum").alias("print"), packed("above").alias("above"), "digest", "n_bytes",
        (F.col("bytes") - F.col("n_bytes")).alias("bytes_above"),
    )


def joined_digests(ended: DataFrame) -> DataFrame:
    """``depth, print, ends_sha256``: of the ids that end at a node, ascending and joined by commas.

    Ids are joined in ranges first; a node's ranges then pass through one digest in order, however many there are.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    ranges = ended.groupBy(*NODE, F.floor(F.col("conv_id") / IDS).alias("range")).agg(ids.cast("binary").alias("ids"))
    ordered = ranges.repartition(*NODE).sortWithinPartitions(*NODE, "range")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for depth, at, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
                if (depth, at) == node:
                    state.update(b",")
                else:
                    done += [(*node, state.hexdigest())] if node else []
                    node, state = (depth, at), hashlib.sha256()
                state.update(ids)
            yield rows_of(done)
        yield rows_of([(*node, state.hexdigest())] if node else [])

    def rows_of(done: list) -> pa.RecordBatch:
        columns = list(zip(*done)) or [(), (), ()]
        types = (pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [*NODE, "ends_sha256"])

    return ordered.select(*NODE, "ids").mapInArrow(digest, "depth long, print long, ends_sha256 string")


def prefix_trie(turns: DataFrame, branches: DataFrame) -> DataFrame:
    """The nodes of the trie: one row for every distinct sequence of first turns, the empty one included.

    ``turns``: conv_id, turn, role, text. They are ordered by turn, null first, and equal ones by content; null
    roles and texts count as empty, and rows without conv_id are left out. ``branches``: conv_id, base_id, head.
    Such a conversation has the first ``head`` turns of its base (all if it has fewer, none if there is no such
    base), then its own turns after its first ``head``. Without a row in ``branches``, it has its own turns.

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves``, ``saved_tokens`` (bytes of turns that a store of the trie holds once instead of for every member,
    in the node and below) and ``ends_sha256`` (of the members that end here). No turns give no rows.
    """
    attempt = 0
    while True:
        powers = Powers(attempt)
        paths = cut_lineage(composed_paths(cut_lineage(summed_turns(turns, powers)), branches, powers))
        nodes = cut_lineage(paths.groupBy(*NODE).agg(
            F.min(F.struct("conv_id", "bytes_above")).alias("first"),
            F.count("*").alias("n_convs"),
            F.count_if(F.col("depth") == F.col("length")).alias("n_ends"),
            F.min("above").alias("above"),
            ((F.min("above") == F.max("above")) & (F.min("digest") == F.max("digest"))).alias("equal"),
        ).select(*NODE, "first.*", "n_convs", "n_ends", "above", "equal"))
        if nodes.where("not equal").isEmpty():
            break
        attempt += 1

    # What a conversation is the smallest member of: the turns from some depth on, and perhaps a leaf.
    owned = nodes.groupBy("conv_id").agg(
        F.min(F.struct("depth", "bytes_above")).alias("own"), F.bool_or(F.col("n_ends") == F.col("n_convs")).alias("leaf")
    )
    members = paths.join(owned, "conv_id", "left")
    copied = F.coalesce("own.bytes_above", "total") - F.col("bytes_above")
    below = members.groupBy(*NODE).agg(
        F.count_if((F.col("length") > F.col("depth")) & (F.col("own.depth") <= F.col("depth") + 1)).alias("n_children"),
        F.count_if("leaf").alias("n_leaves"),
        F.sum(F.greatest(copied, F.lit(0))).alias("saved_tokens"),
    )
    ends = joined_digests(paths.where("depth = length").select(*NODE, "conv_id"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("print").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(below, NODE).join(ends, NODE, "left").join(parents, ["depth", "above"], "left")
    nothing = hashlib.sha256().hexdigest()
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"),
    )
