"""Track fact versions across publications in a slowly changing (SCD Type 2) table.

A version is valid from publication ``valid_from`` (inclusive) to ``valid_to`` (exclusive). Unlike
an upsert, this also detects facts that were removed from a publication.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkhours.schemas import CORRECTABLE_COLUMNS, FACT_KEY, FACTS_SCHEMA, column_names

CHANGE_TYPES = ("inserted", "corrected", "restored", "withdrawn")

_VALUE_COLUMNS = [
    column for column in column_names(FACTS_SCHEMA) if column not in FACT_KEY
]

# A faulty publication can have null keys, so wrap the key in a struct for a null-safe join.
# started_at is never null; using it as a separate join key lets Spark sort on a prefix.
_KEY_EXPRS = ("started_at", f"struct({', '.join(FACT_KEY)}) AS key")
_JOIN_KEYS = ["started_at", "key"]


def revisions(
    current: DataFrame, withdrawn: DataFrame, published: DataFrame
) -> DataFrame:
    """Diff a publication against the ``current`` versions, returning one row per changed ``key``.

    Each row has the ``change`` type, the old version (``before``) and the new values (``after``).
    ``withdrawn`` holds the keys removed by any earlier publication. Keys are unique, so neither
    join is skewed.
    """
    value_columns = ", ".join(_VALUE_COLUMNS)
    before = current.selectExpr(
        *_KEY_EXPRS, f"struct({value_columns}, valid_from, opened_by) AS before"
    )
    after = published.selectExpr(*_KEY_EXPRS, f"struct({value_columns}) AS after")
    is_unchanged = " AND ".join(
        f"before.{column} <=> after.{column}" for column in CORRECTABLE_COLUMNS
    )
    withdrawn_keys = withdrawn.selectExpr(
        *_KEY_EXPRS, "true AS was_withdrawn"
    ).distinct()
    change_type = """
        CASE WHEN after IS NULL THEN 'withdrawn'
             WHEN before IS NOT NULL THEN 'corrected'
             WHEN was_withdrawn THEN 'restored'
             ELSE 'inserted' END AS change"""
    changed = before.join(after, _JOIN_KEYS, "full").filter(f"NOT ({is_unchanged})")
    return changed.join(withdrawn_keys, _JOIN_KEYS, "left").selectExpr(
        *_JOIN_KEYS, change_type, "before", "after"
    )


def apply_revisions(
    current: DataFrame, changes: DataFrame, publication: int
) -> DataFrame:
    """Apply changes from :func:`revisions` and return the unchanged, closed and new versions."""
    opened = changes.filter("after IS NOT NULL").selectExpr(
        "key.*", "after.*", f"{publication} AS valid_from", "change AS opened_by"
    )
    closed = changes.filter("before IS NOT NULL").selectExpr(
        "key.*", "before.*", f"{publication} AS valid_to", "change AS closed_by"
    )
    replaced = changes.filter("before IS NOT NULL")
    unchanged = (
        current.selectExpr("*", *_KEY_EXPRS)
        .join(replaced, _JOIN_KEYS, "left_anti")
        .drop("key")
    )
    return unchanged.unionByName(closed).unionByName(opened, allowMissingColumns=True)


def get_facts_as_of(versions: DataFrame, publication: int) -> DataFrame:
    """Return a snapshot of the facts as of the given publication."""
    is_open = F.col("valid_to").isNull() | (F.col("valid_to") > publication)
    snapshot = versions.filter((F.col("valid_from") <= publication) & is_open)
    return snapshot.select(column_names(FACTS_SCHEMA))
