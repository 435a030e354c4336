"""Pass texts to Python workers in Arrow chunks of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.columns import ColumnOrName, column

# Target bytes and maximum rows per chunk, chosen so that the arrays derived from a chunk fit in the
# CPU cache. A text that exceeds the byte target is never split.
CHUNK_BYTES = 2**18
CHUNK_ROWS = 512


def to_utf8(text: ColumnOrName) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(column(text).cast("string"), F.lit("")).cast("binary")


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[ColumnOrName], Column]:
    """Build an Arrow UDF that applies `kernel` to chunks of UTF-8 texts, with one result per text.

    Only the text leaves the JVM, so other columns add no overhead, whatever their names.
    """

    @F.arrow_udf(result_type)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[chunk]) for chunk in get_chunk_slices(texts)]
        )

    return lambda text: apply_kernel(to_utf8(text))


def map_chunks(
    df: DataFrame, text_col: str, kernel: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply `kernel` to each chunk of `df`, sizing chunks by the binary column `text_col`."""

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, text_col):
            yield pa.record_batch(kernel(chunk))

    return df.mapInArrow(apply_kernel, schema)


def map_groups(
    df: DataFrame, group_col: str, kernel: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply `kernel` to batches of complete groups. Each group must be of bounded size.

    `df` must be partitioned by the numeric column `group_col` and sorted by it in ascending order.
    """

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            group_ids = batch[group_col].to_numpy()
            if last_group_start := int(np.searchsorted(group_ids, group_ids[-1])):
                yield pa.record_batch(
                    kernel(pa.concat_batches([*buffered, batch[:last_group_start]]))
                )
                buffered = []
            buffered.append(batch[last_group_start:])
        if buffered:
            yield pa.record_batch(kernel(pa.concat_batches(buffered)))

    return df.mapInArrow(apply_kernel, schema)


def iter_chunks(
    batches: Iterator[pa.RecordBatch], text_col: str
) -> Iterator[pa.RecordBatch]:
    """Yield the rows of `batches` in chunks sized by the binary column `text_col`."""
    for batch in batches:
        for chunk in get_chunk_slices(batch[text_col]):
            yield batch[chunk]


def get_chunk_slices(texts: pa.Array) -> list[slice]:
    """Return the slices that split binary `texts` into chunks."""
    sizes = np.maximum(pc.binary_length(texts).to_numpy(), CHUNK_BYTES // CHUNK_ROWS)
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // CHUNK_BYTES
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return [
        slice(start, stop) for start, stop in zip(starts, [*starts[1:], len(texts)])
    ]
