"""Arrow batches of texts inside tasks: slices of bounded size, and their bytes as arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def in_slices(batch: pa.RecordBatch, column: str = "_text", characters: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices of about so many bytes of text, at least a row each.

    ``column`` holds the texts, or their lengths.
    """
    lengths = batch[column] if pa.types.is_integer(batch[column].type) else pc.binary_length(batch[column])
    sizes = np.cumsum(pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        done = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, done + characters, side="right")))
        yield batch.slice(start, end - start)
        start = end


def utf8(texts: pa.Array, before: str = "", after: str = "") -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, each between ``before`` and ``after``, and the places where texts begin.

    The second array has one more entry than there are texts: the end of the last.
    A null text counts as empty.
    """
    column = pc.fill_null(texts, "").cast(pa.large_string())
    if before or after:
        ends = (pa.scalar(x, pa.large_string()) for x in (before, after, ""))
        column = pc.binary_join_element_wise(next(ends), column, *ends)
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[starts[0]:starts[-1]], starts - starts[0]
