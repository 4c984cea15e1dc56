"""Helpers for running NumPy code on size-bounded slices of text rows within Spark tasks.

Individual texts are never split, so task memory scales with the slice size or the longest text.
"""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedsieve.llm.words import counts_to_offsets, changes
from feedsieve.session import new_scratch_path, set_if_unset
from feedsieve.sources.files import resolve

SLICE_BYTES = 2**20

Columns = Sequence[pa.Array | np.ndarray | list]

_BYTES_PER_ROW = 256
_BATCH_BYTES = 6 * 2**20
_PACKAGE_DIR = Path(__file__).resolve().parents[1]


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices of at most ``max_bytes``, excluding each slice's last row."""
    row_sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_ROW
    slice_starts = np.flatnonzero(
        changes(counts_to_offsets(row_sizes)[:-1] // max_bytes)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*slice_starts, len(texts)]))


def with_text_columns(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    *,
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``func`` to each slice of texts.

    Only the text column is serialized to Python; the other columns stay in the JVM.
    """
    configure_python_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    pa_schema = arrow_schema(schema)

    @arrow_udf(spark_schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(texts, slice_bytes):
                yield to_record_batch(
                    func(texts[row_slice]), pa_schema
                ).to_struct_array()

    result = compute_columns(col(column).cast("string"))
    return df.withColumns({name: result[name] for name in spark_schema.names})


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    *,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map ``func`` over slices of ``df`` to produce rows of ``schema``. Requires a ``text`` column."""
    configure_python_workers(df.sparkSession)
    pa_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], slice_bytes):
                yield to_record_batch(func(batch[row_slice]), pa_schema)

    return df.mapInArrow(process_batches, schema)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from the columns, using the names and types in ``schema``."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def group_structs_by_row(
    row_indices: np.ndarray, n_rows: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Group structs into one list for each of ``n_rows`` rows. ``row_indices`` must be sorted."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)), structs
    )


def configure_python_workers(spark: SparkSession) -> None:
    """Ship this library to the executors and limit the Arrow batch size unless already configured.

    Both the JVM and Python hold each batch off-heap, and batches are processed in slices anyway.
    """
    set_if_unset(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_BATCH_BYTES))
    _distribute_package(spark)


@cache
def _distribute_package(spark: SparkSession) -> None:
    """Distribute this package via shared storage so executors can import it without installing it."""
    if not _PACKAGE_DIR.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in _PACKAGE_DIR.rglob("*.py"):
            zip_file.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'library')}.zip"
    file_system, hadoop_path = resolve(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(archive.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(path)
