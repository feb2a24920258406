"""Running a vectorised function over whole texts in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# Bytes of text handed to the function at once. A single longer text is handed over alone.
SLICE_BYTES = 2_000_000
_TEXT = "_whole_text"


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts add up to about ``limit`` bytes."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // limit
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
        yield batch.slice(int(start), int(end - start))


def kept_columns(df: DataFrame, added: Sequence[str]) -> list[str]:
    """The columns of ``df`` that no added column replaces (names are compared as Spark does, without case)."""
    taken = {name.lower() for name in added}
    return [name for name in df.columns if name.lower() not in taken]


def map_texts(
    docs: DataFrame,
    make: Callable[[], Callable[[list[str | None]], Sequence[Sequence]]],
    added: StructType,
    text: str = "text",
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Append the columns ``added``, computed from every whole text.

    ``make`` runs once in each task and returns the function applied to lists of
    texts; the function returns one sequence per added column. ``carry`` names
    the input columns to keep (all by default); an input column with the name of
    an added one is replaced.
    """
    carry = kept_columns(docs.select(*carry) if carry is not None else docs, added.names)
    given = docs.select(*[F.col(f"`{name}`") for name in carry], F.col(text).alias(_TEXT))
    schema = StructType([*(docs.schema[name] for name in carry), *(StructField(f.name, f.dataType) for f in added)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in text_slices(batch, _TEXT) if batch.num_rows else ():
                columns = compute(part.column(_TEXT).to_pylist())
                found = [pa.array(values) for values in columns]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *found], names=schema.names)

    return given.mapInArrow(run, schema)
