"""Matrices of fixed size added up over all texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from payrisk.llm.text import slices

#: Spark adds the matrix up in so many pieces.
STRIPES = 64


def sum_over_texts(
    texts: DataFrame, shape: tuple[int, int], add: Callable[[np.ndarray, pa.Array], None], limit: int
) -> np.ndarray:
    """Let ``add`` put each slice of texts into a zero matrix in every task, and sum those of all tasks.

    The number of rows must be a multiple of ``STRIPES``. Spark's sums of vectors are a little off where tasks
    differ, so sums of whole numbers need rounding.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for part in slices(batch, limit=limit):
                add(total, part.column("text"))
        if total.any():
            pieces = pa.array(list(total.reshape(STRIPES, -1)))
            yield pa.RecordBatch.from_arrays([pa.array(range(STRIPES)), pieces], ["stripe", "total"])

    rows = texts.select("text").mapInArrow(partial, "stripe long, total array<double>")
    sums = rows.groupBy("stripe").agg(Summarizer.sum(array_to_vector("total"))).collect()
    pieces = [r[1].toArray() for r in sorted(sums, key=lambda r: r[0])]
    return np.concatenate(pieces).reshape(shape) if pieces else np.zeros(shape)
