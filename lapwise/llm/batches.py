"""Handing texts and numbers to tasks through Arrow, in portions of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A task works on this much text at a time, or on one text if that is longer.
CHUNK_BYTES = 1 << 19
_BYTES_PER_ROW = 16

Columns = Sequence[Sequence | np.ndarray | pa.Array]


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches, in order, into runs of rows whose `text` has about `chunk_bytes` in all."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _BYTES_PER_ROW
        )
        chunk_of_row = (np.cumsum(sizes) - sizes) // chunk_bytes
        firsts = np.flatnonzero(np.diff(chunk_of_row, prepend=-1))
        for first, end in pairwise([*firsts, len(batch)]):
            yield batch.slice(first, end - first)


def make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    """A function that turns one list or array per field of `schema` into a record batch."""
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def make(columns: Columns) -> pa.RecordBatch:
        typed = zip(columns, fields.types, strict=True)
        return pa.record_batch(
            [pa.array(values, kind) for values, kind in typed], schema=fields
        )

    return make


def map_batches(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """`mapInArrow` for a function that yields plain columns."""
    make = make_batch_builder(schema)
    return rows.mapInArrow(lambda batches: map(make, compute(batches)), schema)


def apply_text_udf(
    compute: Callable[..., Columns], schema: str, text: Column, *more: Column
) -> Column:
    """A struct of `schema` for each row, computed chunk by chunk.

    `compute` takes a list of texts, which must not be null, and a list for each of `more`.
    """
    make = make_batch_builder(schema)

    @arrow_udf(StructType.fromDDL(schema))
    def by_chunk(inputs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunk_text_batches(map(pa.RecordBatch.from_struct_array, inputs)):
            yield make(
                compute(*(column.to_pylist() for column in chunk.columns))
            ).to_struct_array()

    return by_chunk(struct(text.alias("text"), *more))


def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of the batches, converted one at a time because each may be large."""
    for batch in batches:
        for at in range(len(batch)):
            yield batch.slice(at, 1).to_pylist()[0]


def compress_arrays(arrays: Iterable[np.ndarray]) -> list[bytes]:
    """Compress arrays of integers, byte place by byte place, so small or sorted ones are cheap."""
    compressor = zstandard.ZstdCompressor(level=1)
    packed = []
    for numbers in arrays:
        unsigned = numbers.astype("<i8", copy=False).ravel().view("<u8")
        width = (int(unsigned.max(initial=1)).bit_length() + 7) // 8
        by_place = np.ascontiguousarray(
            unsigned.view(np.uint8).reshape(-1, 8).T[:width]
        )
        packed.append(bytes([width]) + compressor.compress(by_place.ravel()))
    return packed


def decompress_arrays(packed: Iterable[bytes]) -> list[np.ndarray]:
    """The arrays that were given to `pack`, flattened."""
    decompressor = zstandard.ZstdDecompressor()
    arrays = []
    for one in packed:
        by_place = np.frombuffer(decompressor.decompress(one[1:]), np.uint8).reshape(
            one[0], -1
        )
        numbers = np.zeros((by_place.shape[1], 8), np.uint8)
        for place, values in enumerate(by_place):
            numbers[:, place] = values
        arrays.append(numbers.view("<i8").ravel())
    return arrays
