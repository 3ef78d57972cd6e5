"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file.

Long texts are cut at safe boundaries first, so that no single call holds a huge list of matches: no
match of the split pattern runs from a letter or digit over into the white space after it, so encoding
the parts one by one gives the ids of the whole.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docharvest.llm.common import id_and_text, map_texts, read_table, tokenizer_file

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters after which a long text is cut at the next safe boundary.
PART_CHARS = 100_000
SAFE_BOUNDARY = re.compile(r"(?<=[^\W_])(?=[ \n])")


@lru_cache(maxsize=1)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content; one per worker process."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    table = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("local", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def safe_parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Parts of a text that can be encoded one by one; a text without a boundary stays whole."""
    start = 0
    while len(text) - start > size and (cut := SAFE_BOUNDARY.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(enc: tiktoken.Encoding, text: str) -> bytes:
    """The token ids of a text, packed as little-endian unsigned 32-bit integers."""
    return b"".join(np.asarray(enc.encode_ordinary(part), dtype="<u4").tobytes() for part in safe_parts(text))


def decode_ids(enc: tiktoken.Encoding, ids: bytes) -> bytes:
    """The raw bytes that packed token ids stand for, valid UTF-8 or not."""
    return enc.decode_bytes(np.frombuffer(ids, dtype="<u4").tolist())


def _ranks(df: DataFrame, path: str):
    with open(path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` of every text: ids packed as little-endian unsigned 32-bit integers.

    ``ranks`` is the path of a tiktoken rank file on the driver. Null or empty texts have no ids.
    Strings that look like special tokens are ordinary text.
    """
    table = _ranks(docs, ranks)

    def start():
        enc = encoding(table.value)

        def apply(texts):
            ids = [encode_text(enc, t.decode()) for t in texts]
            return {"n_tokens": [len(i) // 4 for i in ids], "ids": ids}

        return apply

    return map_texts(id_and_text(docs), start, "n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """``doc_id, decoded`` from ``doc_id, ids``: the raw bytes of every document (null ids: none)."""
    table = _ranks(encoded, ranks)

    def start():
        enc = encoding(table.value)
        return lambda packed: {"decoded": [decode_ids(enc, ids or b"") for ids in packed]}

    return map_texts(encoded.select("doc_id", "ids"), start, "decoded binary")


def round_trip(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id, n_tokens, ids, decoded``: every text encoded and its ids decoded again, in one pass."""
    table = _ranks(docs, ranks)

    def start():
        enc = encoding(table.value)
        return lambda packed: {"decoded": [decode_ids(enc, ids) for ids in packed]}

    encoded = encode_documents(docs, ranks).withColumn("packed", F.col("ids"))
    return map_texts(encoded, start, "decoded binary", carry=3)


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to, to compare encoded copies."""
    both = round_trip(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return both.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
