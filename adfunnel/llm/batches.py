"""Helpers for applying vectorised functions to a text column in batches of bounded byte size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from adfunnel.llm.arrays import bounded_slices

BATCH_BYTES = 1 << 20


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("binary"), lit(b""))


def text_batches(
    texts: pa.Array, *extra_columns: pa.Array, limit: int = BATCH_BYTES
) -> Iterator[tuple]:
    """Yield lists of texts totalling at most `limit` bytes, each with the matching slices of `extra_columns`.

    A text over the limit gets its own batch and is never split.
    """
    for batch_slice in bounded_slices(pc.binary_length(texts).to_numpy(), limit):
        yield texts[batch_slice].to_pylist(), *(
            column[batch_slice] for column in extra_columns
        )


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    *extra_columns: str,
    limit: int = BATCH_BYTES,
) -> Column:
    """Apply `func(texts, *extra_columns)` to batches of `text_bytes` as an Arrow UDF returning one value per text."""

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(*batch) for batch in text_batches(*columns, limit=limit)]
        )

    # The UDF is deterministic. Marking it nondeterministic stops Spark re-evaluating it for a filter on its result.
    return arrow_udf(apply_in_batches, return_type).asNondeterministic()(
        text_bytes(), *extra_columns
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
