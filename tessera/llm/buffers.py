"""Texts of an Arrow batch as one byte array, so that numpy can scan many documents at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def slices(batches: Iterator[pa.RecordBatch], max_bytes: int = 1 << 20, max_texts: int = 2000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice has up to ``max_texts`` texts of about ``max_bytes`` together (a longer text stays whole)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column("text"))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1)
            end = min(end, at + max_texts)
            yield batch.slice(at, end - at)
            at = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each begins (one more entry than texts). Null texts are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def map_texts(docs: DataFrame, scan: Callable[[pa.RecordBatch], dict[str, object]],
              schema: str | StructType) -> DataFrame:
    """Apply ``scan`` to slices of ``docs`` (which has a ``text`` column); it returns columns by name."""
    arrow = to_arrow_schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = scan(part)
            yield pa.RecordBatch.from_arrays([found[f.name].cast(f.type) if isinstance(found[f.name], pa.Array)
                                              else pa.array(found[f.name], f.type) for f in arrow], schema=arrow)

    return docs.mapInArrow(run, schema)
