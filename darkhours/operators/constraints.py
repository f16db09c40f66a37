"""Count constraint violations. Parquet does not enforce constraints, so they are checked in bulk."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkhours.operators.merge import find_unmatched_rows
from darkhours.sources.frames import union_all


@dataclass(frozen=True)
class Constraints:
    """Integrity constraints for one table.

    ``key`` is the primary key: unique and, like ``required``, non-null. ``checks`` are named SQL
    conditions that must not be false. ``parents`` maps each foreign key to the table it references.
    """

    key: Sequence[str]
    required: Sequence[str] = ()
    checks: Mapping[str, str] = field(default_factory=dict)
    parents: Mapping[str, str] = field(default_factory=dict)


def violations(
    df: DataFrame, constraints: Constraints, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per constraint, with its name as ``rule`` and its violation count, even if 0."""
    required_columns = (*constraints.key, *constraints.required)
    not_null_check = " AND ".join(f"{name} IS NOT NULL" for name in required_columns)
    checks = {"not_null": not_null_check, **constraints.checks}
    counts = [
        df.selectExpr(
            *(f"count_if(NOT ({check})) AS {name}" for name, check in checks.items())
        ),
        _sum_row_counts(
            df.groupBy(*constraints.key).count(), "count - 1", "unique_key"
        ),
    ]
    for column, parent in constraints.parents.items():
        value_counts = df.filter(F.isnotnull(column)).groupBy(column).count()
        orphans = find_unmatched_rows(tables[parent], value_counts, [column])
        counts.append(_sum_row_counts(orphans, "count", f"known_{column}"))
    return union_all(
        count.unpivot([], count.columns, "rule", "violations") for count in counts
    )


def _sum_row_counts(group_counts: DataFrame, count_expr: str, alias: str) -> DataFrame:
    return group_counts.selectExpr(f"coalesce(sum({count_expr}), 0) AS {alias}")
