"""Reading columns of embeddings as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    limit = F.lit(float("inf"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def as_matrix(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten()).astype(kind).reshape(len(column), -1)
