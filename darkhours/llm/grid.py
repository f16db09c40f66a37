"""Quantize embeddings to an integer grid so that duplicates compare equal and sums are exact."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darkhours.llm.support.vectors import Vectors


def quantize_vector(column: str, scale: int, offset: int) -> Column:
    """Quantize a vector as ``floor(scale * x) + offset``; null unless all elements fit in 62 bits."""

    @F.arrow_udf("array<bigint>")
    def quantize(batch: pa.Array) -> pa.Array:
        vectors = Vectors.of(batch, largest=2.0**61 / scale)
        return vectors.lists(
            np.floor(scale * vectors.entries).astype(np.int64) + offset
        )

    return quantize(F.col(column).cast("array<double>"))


def scaled_squared_deviation(
    points: DataFrame, column: str, n: int, dimensions: int
) -> Column:
    """Return each point's squared distance from the mean of ``n`` points, scaled by ``n`` squared.

    The result is null on 64-bit overflow. Points whose length is not ``dimensions`` are excluded.
    """
    elements = points.filter(F.size(column) == dimensions).select(F.posexplode(column))
    sums = (
        elements.groupBy("pos")
        .agg(F.sum(F.col("col").cast("decimal(38, 0)")))
        .collect()
    )
    means = [divmod(int(total), n) for _, total in sorted(sums)]
    quotients, remainders = np.array(means, np.int64).reshape(-1, 2).T

    @F.arrow_udf("bigint")
    def compute_deviation(batch: pa.Array) -> pa.Array:
        vectors = Vectors.of(batch, length=dimensions)
        deltas = vectors.matrix(dimensions) - quotients
        exact = np.square(n * deltas - remainders).sum(axis=1)
        approx = np.square(float(n) * deltas - remainders).sum(axis=1)
        values = np.zeros(len(batch), np.int64)
        is_valid = vectors.sizes > 0
        values[is_valid] = exact
        is_valid[vectors.sizes > 0] = np.abs(approx - exact) < 2.0**62
        return pa.array(values, mask=~is_valid)

    return compute_deviation(column)
