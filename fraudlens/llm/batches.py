"""Add columns computed in Python, in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# A batch is worked on in slices of about this size, so that long texts do not
# pile up beside what is made of them.
SLICE_BYTES = 4 << 20


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    rows = max(1, int(batch.num_rows * SLICE_BYTES / max(batch.nbytes, SLICE_BYTES)))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def add_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[..., Sequence],
    fields: Sequence[T.StructField],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``df`` with the columns that ``compute`` makes of ``inputs``.

    ``compute`` takes one list of values per input and returns one sequence per
    field. ``keep`` names the columns of ``df`` to carry along (all by default);
    one that has the name of a new column, in any case, gives way to it.
    """
    made = {f.name.lower() for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in made]
    given = [f"__input_{i}" for i in range(len(inputs))]
    data = df.select(*(df[f"`{c}`"] for c in kept), *(c.alias(n) for c, n in zip(inputs, given, strict=True)))
    schema = T.StructType([f for f in data.schema.fields if f.name not in given] + list(fields))
    new = [pa.field(f.name, to_arrow_type(f.dataType)) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                out = compute(*(c.to_pylist() for c in part.columns[len(kept):]))
                columns = part.columns[: len(kept)] + [pa.array(v, f.type) for v, f in zip(out, new, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, schema=pa.schema([*part.schema][: len(kept)] + new))

    return data.mapInArrow(run, schema)
