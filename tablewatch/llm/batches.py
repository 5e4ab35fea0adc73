"""Apply Python functions to texts in size-bounded slices, regardless of Spark's Arrow batch size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tablewatch.functions import ColumnOrName
from tablewatch.llm.columns import text_or_empty

SLICE_SIZE = 1 << 20


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield slices of strings or lists with up to ``SLICE_SIZE`` bytes or items. A larger value gets its own slice."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    end_offsets = np.cumsum(lengths.fill_null(0).to_numpy().astype(np.int64) + 1)
    start = 0
    while start < len(values):
        offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1, int(np.searchsorted(end_offsets, offset + SLICE_SIZE, "right"))
        )
        yield slice(start, stop)
        start = stop


def map_slices(
    func: Callable[[pa.Array], Sequence | pa.Array],
    values: ColumnOrName,
    return_type: str,
) -> Column:
    """Apply ``func`` to each slice in an Arrow UDF. It must return one value of SQL type ``return_type`` per row."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch):
                yield pa.array(func(batch[batch_slice]), arrow_type)
            # Workers are reused across stages, and each pool would otherwise retain its peak allocation.
            for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
                pool.release_unused()

    return apply_to_slices(values)


def map_texts(
    func: Callable[[list[str]], Sequence | pa.Array],
    text: ColumnOrName,
    return_type: str,
) -> Column:
    """Like ``map_slices``, but ``func`` receives Python strings, with nulls replaced by empty strings."""
    return map_slices(
        lambda texts: func(texts.to_pylist()), text_or_empty(text), return_type
    )


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths, without copying."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection that spreads unsigned 64-bit values uniformly over their range."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
