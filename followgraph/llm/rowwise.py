"""Add a column that Python computes from the texts of a table, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType


def with_text_result(docs: DataFrame, text_col: str, name: str, kind: DataType, make: Callable[[], Callable[[pa.Array], pa.Array]]) -> DataFrame:
    """``docs`` with a last column ``name``; ``make`` runs once per task and returns what maps a batch of texts.

    Rows are neither moved nor joined, and columns may have any names, repeated ones too.
    """
    inner = [f"c{i}" for i in range(len(docs.columns))]
    at = docs.columns.index(text_col)

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_texts = make()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, of_texts(batch.column(at))], [*inner, name])

    fields = [StructField(c, f.dataType) for c, f in zip(inner, docs.schema.fields, strict=True)]
    return docs.toDF(*inner).mapInArrow(per_task, StructType([*fields, StructField(name, kind)])).toDF(*docs.columns, name)
