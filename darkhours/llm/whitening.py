"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

The covariance matrix is never materialized. Each pass computes ``X.T @ (X @ Q)`` for the centred
rows X and a thin block Q, so task, shuffle and driver data sizes scale with dimensions times block
width, regardless of row count.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkhours.errors import InvalidRequest
from darkhours.llm.subspace_iteration import leading_eigenpairs
from darkhours.llm.support.tables import workspace
from darkhours.llm.support.vectors import Vectors
from darkhours.llm.vector_blocks import iter_matrices, decode_block, to_vector_blocks
from darkhours.sources.scratch import materialize

# Variances below this fraction of the largest are indistinguishable from rounding error.
_MIN_VARIANCE = 1e-11

# Larger entries risk overflowing a double when their squares are summed.
_MAX_ENTRY = 1e70


@dataclass(frozen=True)
class Centre:
    """A mean stored as one input vector plus an offset from it, to preserve precision."""

    origin: np.ndarray
    shift: np.ndarray

    def subtract_from(self, rows: np.ndarray) -> np.ndarray:
        """Subtract the mean from each row."""
        return (rows - self.origin) - self.shift


@dataclass(frozen=True)
class WhiteningModel:
    """A model fitted on ``n`` vectors: unit ``components`` as columns and descending ``variances``.

    ``identity_error`` is the maximum absolute difference between the covariance of the whitened
    training vectors and the identity. ``passes`` counts multiplications by the covariance matrix.
    """

    n: int
    centre: Centre
    components: np.ndarray
    variances: np.ndarray
    total_variance: float = 0.0
    identity_error: float = 0.0
    passes: int = 0

    @property
    def dimensions(self) -> int:
        """The length of the input vectors."""
        return len(self.components)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def transform(self, batch: pa.Array) -> pa.Array:
        """Whiten a batch of vectors, returning null for invalid ones."""
        vectors = Vectors.of(batch, _MAX_ENTRY, self.dimensions)
        centred = self.centre.subtract_from(vectors.matrix(self.dimensions))
        return vectors.lists(centred @ (self.components / np.sqrt(self.variances)))


def fit_whitening(
    vectors: DataFrame, components: int = 16, column: str = "embedding"
) -> WhiteningModel:
    """Fit the top principal components of all valid vectors, normalizing the covariance by ``n``.

    A vector is valid if it is non-empty, has the most common length (ties go to the longer), and
    contains only numbers below 1e70 in magnitude. Vectors are not deduplicated. Zero-variance
    directions cannot be whitened, so few, short or collinear vectors yield fewer components, and
    empty input yields none. Each component's largest-magnitude entry is positive; the basis is
    arbitrary for equal variances. Other columns are ignored.
    """
    if components < 1:
        raise InvalidRequest("components must be positive")
    with workspace(vectors.sparkSession):
        blocks = materialize(
            to_vector_blocks(vectors, column, _MAX_ENTRY), "vector-blocks"
        )
        sample_block = F.min(F.struct(*blocks.columns))
        size_counts = blocks.groupBy("size").agg(F.sum("n").alias("n"), sample_block)
        if (
            most_common := size_counts.orderBy(F.desc("n"), F.desc("size")).first()
        ) is None:
            return WhiteningModel(
                0, Centre(np.empty(0), np.empty(0)), np.empty((0, 0)), np.empty(0)
            )
        size, n, block = most_common
        valid_blocks = blocks.filter(F.col("size") == size)
        origin = decode_block(block.asDict())[0]
        return _fit_components(
            partial(_average_over_blocks, valid_blocks, n), n, origin, components
        )


def whiten(
    vectors: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add ``whitened``: the projection onto each component, divided by its standard deviation.

    The result is null for vectors that are invalid or do not match the model's dimensions. All rows
    are preserved regardless of id, and empty input gives empty output. No shuffle is required. An
    existing ``whitened`` column is replaced.
    """

    @F.arrow_udf("array<double>")
    def transform(batch: pa.Array) -> pa.Array:
        return model.transform(batch)

    return vectors.withColumn(
        "whitened", transform(F.col(column).cast("array<double>"))
    )


def _fit_components(
    average: Callable, n: int, origin: np.ndarray, num_components: int
) -> WhiteningModel:
    dimensions = len(origin)
    centre = Centre(origin, average(lambda rows: (rows - origin).sum(axis=0)))
    (total_variance,) = average(
        lambda rows: np.square(centre.subtract_from(rows)).sum()
    )
    if total_variance == 0:
        return WhiteningModel(n, centre, np.empty((dimensions, 0)), np.empty(0))

    def multiply_by_covariance(block: np.ndarray) -> np.ndarray:
        def compute_partial_product(rows: np.ndarray) -> np.ndarray:
            centred = centre.subtract_from(rows)
            return centred.T @ (centred @ block)

        return average(compute_partial_product).reshape(block.shape)

    eigenpairs = leading_eigenpairs(
        multiply_by_covariance, dimensions, min(num_components, dimensions)
    )
    has_variance = eigenpairs.values > _MIN_VARIANCE * eigenpairs.values[0]
    variances, axes = (
        eigenpairs.values[has_variance],
        eigenpairs.vectors[:, has_variance],
    )
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(variances))])

    def compute_whitened_scatter(rows: np.ndarray) -> np.ndarray:
        whitened = centre.subtract_from(rows) @ (axes / np.sqrt(variances))
        return whitened.T @ whitened

    error = np.abs(
        average(compute_whitened_scatter) - np.eye(len(variances)).ravel()
    ).max()
    return WhiteningModel(
        n,
        centre,
        axes,
        variances,
        float(total_variance),
        float(error),
        eigenpairs.passes,
    )


def _average_over_blocks(
    blocks: DataFrame, n: int, summand: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``summand`` over all row batches in one pass, and return the flattened sum over ``n``.

    Each task emits one partial sum, which Spark aggregates element-wise.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.ravel(sum(map(summand, iter_matrices(batches)), 0.0))
        yield pa.record_batch([np.arange(len(total)), total], ["cell", "value"])

    sums = (
        blocks.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    return sums.toArrow().sort_by("cell").column(1).to_numpy() / n
