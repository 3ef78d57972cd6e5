"""Helpers shared by the text operators: reading tables, Arrow mapping of texts, byte-level words."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docharvest.session import new_work_dir

# Rows and bytes of text handed to an operator at a time, which bounds the Python lists it builds.
ROWS_AT_A_TIME = 4096
BYTES_AT_A_TIME = 16 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``, by any path that Spark can read."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Copy:
    """A table written to the checkpoint folder for the steps that read it, and removed when they are done."""

    def __init__(self, df: DataFrame):
        self.spark, self.path = df.sparkSession, new_work_dir(df.sparkSession, "copy")
        df.write.parquet(self.path)
        self.table = self.spark.read.schema(df.schema).parquet(self.path)

    def remove(self) -> None:
        """Delete the folder this object wrote; call it once everything read from it is written itself."""
        place = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_and_text(docs: DataFrame, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """The id as ``doc_id`` and the text as UTF-8 bytes, null as empty; every other column is left out."""
    return docs.select(
        F.col(row_id).cast("long").alias("doc_id"),
        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"),
    )


def slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch within the limits above; a longer text makes a part of its own."""
    values = batch.column(column)
    if pa.types.is_binary(values.type):
        sizes = pc.fill_null(pc.binary_length(values), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    else:
        sizes = np.full(len(values), values.nbytes // max(len(values), 1))
    ends, at = np.cumsum(sizes), 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        end = int(np.searchsorted(ends, before + BYTES_AT_A_TIME, side="right"))
        end = min(max(end, at + 1), at + ROWS_AT_A_TIME)
        yield batch.slice(at, end - at)
        at = end


def map_texts(rows: DataFrame, start: Callable[[], Callable[[list], dict]], schema: str, carry: int = 1) -> DataFrame:
    """Map texts to new columns in Arrow batches.

    ``rows`` ends with the column to map; the first ``carry`` columns are passed on unchanged.
    ``start`` runs once per task and returns the function from a list of texts to a dict of equally
    long columns. ``schema`` names the new columns.
    """
    kept = rows.schema.fields[:carry]
    out = StructType([*kept, *StructType.fromDDL(schema).fields])
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = start()
        for batch in batches:
            for part in slices(batch, carry):
                columns = apply(part.column(carry).to_pylist())
                arrays = [part.column(i).cast(arrow.field(i).type) for i in range(carry)]
                arrays += [pa.array(columns[f.name], arrow.field(f.name).type) for f in out.fields[carry:]]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return rows.mapInArrow(run, out)


# ASCII letters in lower case, other ASCII as a space; bytes of other letters stay.
LETTER_BYTES = bytes(b | 0x20 if 65 <= b & 0xDF <= 90 else b if b >= 0x80 else 0x20 for b in range(256))


def lower_words(text: bytes) -> list[bytes]:
    """Words between white space (0x20, 0x09-0x0D) with A-Z in lower case and all other bytes unchanged."""
    return text.lower().split()
