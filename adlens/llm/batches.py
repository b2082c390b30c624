"""Running a Python function over the texts of a table in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

from adlens.session import ship_package

#: Bytes of text handled at once. A longer text forms a batch of its own.
BATCH_BYTES = 4 << 20


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``flat[start : start + length]``, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.arange(total) + np.repeat(starts - ends + lengths, lengths)]


def bounded(batch: pa.RecordBatch, column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of the batch, each with about ``limit`` bytes of text or numbers in ``column``."""
    values = batch[column]
    lengths = pc.binary_length(values) if not pa.types.is_list(values.type) else pc.list_value_length(values)
    width = values.type.value_type.bit_width // 8 if pa.types.is_list(values.type) else 1
    sizes = lengths.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) * width
    group = (np.cumsum(sizes) - sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def map_column(
    rows: DataFrame, column: str, add: dict[str, DataType], make: Callable[[], Callable[[list], tuple]], limit: int = BATCH_BYTES
) -> DataFrame:
    """``rows`` with the columns ``add`` in place of ``column``.

    ``make`` runs once per task and returns a function from a list of values
    (NULLs included) to one sequence for each added column. Columns of ``rows``
    that share a name with an added one are replaced.
    """
    stay = [f for f in rows.schema if f.name != column and f.name not in add]
    schema = StructType(list(stay))
    for name, kind in add.items():
        schema = schema.add(name, kind)
    names = [f.name for f in stay]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for whole in batches:
            for part in bounded(whole, column, limit):
                made = function(part[column].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*(part[n] for n in names), *(m if isinstance(m, pa.Array) else pa.array(m) for m in made)],
                    names=[*names, *add],
                )

    ship_package(rows.sparkSession)
    return rows.select(*[f"`{n}`" for n in names], f"`{column}`").mapInArrow(run, schema)
