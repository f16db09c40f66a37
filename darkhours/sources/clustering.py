"""Range-partition rows into files by unit, so that drill-down queries can skip most files."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkhours.functions.arrays import with_count_below
from darkhours.functions.periods import lookup_by_period

# Returns estimated row counts as ``period, unit_id, rows``. A unit may have several partial counts.
UnitSizes = Callable[[], DataFrame]

# A transform on rows already partitioned by output file, as identified by ``FILE_NUMBER_COLUMN``.
FileStep = Callable[[DataFrame], DataFrame]
FILE_NUMBER_COLUMN = "_file"

# Write enough files to use every core, while keeping each between a few MB and about 128 MB.
_TASKS_PER_CORE = 3
_MIN_FILE_ROWS = 100_000
_MAX_FILE_ROWS = 4_000_000

_SAMPLES_PER_FILE = 100
_MAX_SAMPLES = 1_000_000
_SALT_RANGE = 2**30
_RANGE_BOUNDS_SCHEMA = "cuts array<struct<period: int, unit_id: bigint, spread: int>>"


def file_rows(spark: SparkSession, rows: int) -> int:
    """Return the target row count per file for a write of ``rows`` total rows."""
    rows_per_task = rows // (_TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    return min(max(rows_per_task, _MIN_FILE_ROWS), _MAX_FILE_ROWS)


def repartition_for_write(
    rows: DataFrame,
    period_row_counts: Mapping[int, int],
    key: Sequence[str],
    unit_sizes: UnitSizes | None = None,
    post_shuffle: FileStep | None = None,
) -> DataFrame:
    """Repartition ``rows`` into one sorted partition per output file.

    ``period_row_counts`` holds the estimated row count of each period. Rows are range-partitioned
    by period, unit and finally a salt hashed from the unique ``key``, so a typical unit lands in
    one or two files and only a heavily skewed unit spans many.

    Spark's range partitioning would evaluate all rows an extra time to find the bounds. Here they
    are derived from ``unit_sizes``, or else from a count by period and unit, and only if a period
    needs multiple files. Inaccurate estimates cause uneven file sizes but never data loss.

    Rows with the same period, unit and key share a partition, so ``post_shuffle`` can group them
    without another shuffle.
    """
    rows_per_file = file_rows(rows.sparkSession, sum(period_row_counts.values()))
    file_counts = {
        period: row_count // rows_per_file + 1
        for period, row_count in sorted(period_row_counts.items())
    }
    if sum(file_counts.values()) == len(file_counts):
        numbered_df = rows.withColumn(
            FILE_NUMBER_COLUMN,
            lookup_by_period(dict(zip(file_counts, range(len(file_counts))))),
        )
    else:
        unit_counts_df = rows.groupBy("period", "unit_id").agg(
            F.expr("count(*) AS rows")
        )
        rows_per_sample = max(
            rows_per_file / _SAMPLES_PER_FILE,
            sum(period_row_counts.values()) / _MAX_SAMPLES,
        )
        weights = _sample_unit_weights(
            unit_counts_df if unit_sizes is None else unit_sizes(), rows_per_sample
        )
        bounds = [
            bound
            for period in file_counts
            for bound in _compute_range_bounds(
                period, weights[period], file_counts[period]
            )
        ]
        bounds_subquery = rows.sparkSession.createDataFrame(
            pyarrow.table({"cuts": [bounds]}), _RANGE_BOUNDS_SCHEMA
        ).scalar()
        range_key = F.struct(
            "period", "unit_id", F.pmod(F.hash(*key), _SALT_RANGE).alias("spread")
        )
        numbered_df = with_count_below(
            rows, FILE_NUMBER_COLUMN, bounds_subquery, range_key, len(bounds)
        )
    partitioned_df = numbered_df.repartitionById(
        max(sum(file_counts.values()), 1), FILE_NUMBER_COLUMN
    )
    transformed_df = (
        partitioned_df if post_shuffle is None else post_shuffle(partitioned_df)
    )
    return transformed_df.drop(FILE_NUMBER_COLUMN).sortWithinPartitions(
        "period", "unit_id"
    )


def _sample_unit_weights(
    sizes: DataFrame, rows_per_sample: float
) -> dict[int, list[tuple[int, int]]]:
    """Return sampled ``(unit_id, weight)`` pairs for each period, sorted by unit.

    A weight of 1 represents about ``rows_per_sample`` rows.
    """
    rounding_offset = F.pmod(F.xxhash64(*sizes.columns), _SALT_RANGE) / _SALT_RANGE
    rounded_weight = F.floor(F.col("rows") / rows_per_sample + rounding_offset)
    weights_df = sizes.select("period", "unit_id", rounded_weight.alias("weight"))
    weights = defaultdict(list)
    for period, unit_id, weight in sorted(
        weights_df.dropna().filter("weight > 0").collect()
    ):
        weights[period].append((unit_id, weight))
    return weights


def _compute_range_bounds(
    period: int, weights: Sequence[tuple[int, int]], num_files: int
) -> Iterator[dict]:
    """Yield the inclusive upper bound of each file in a period, splitting the weight evenly."""
    total_weight = sum(weight for _, weight in weights)
    cumulative_weight = 0
    file_number = 1
    for unit_id, weight in weights:
        while (
            file_number < num_files
            and file_number * total_weight <= (cumulative_weight + weight) * num_files
        ):
            salt_bound = (
                _SALT_RANGE
                * (file_number * total_weight - cumulative_weight * num_files)
                // (weight * num_files)
            )
            yield {"period": period, "unit_id": unit_id, "spread": salt_bound}
            file_number += 1
        cumulative_weight += weight
    yield {"period": period, "unit_id": 2**63 - 1, "spread": _SALT_RANGE}
