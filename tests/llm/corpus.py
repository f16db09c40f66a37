"""Helpers for small test corpora. All texts, credentials and personal details are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.plans import executed_plan

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row row_key doc doc_key others count score label line line_no length key keys n node group "
    "signature term position word words terms start offset piece shard toxic"
).split()


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a three-partition DataFrame via Arrow, so reading it needs no Python worker."""
    rows = list(rows)
    names = [field.split()[0] for field in schema.split(",")]
    columns = {name: [row[i] for row in rows] for i, name in enumerate(names)}
    return spark.createDataFrame(pyarrow.table(columns), schema).repartition(3)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    names = [
        name
        for name in (*CONFLICTING_COLUMN_NAMES, *extra_columns)
        if name not in df.columns
    ]
    return df.withColumns({name: F.lit("mine") for name in names})


def random_words(
    rng: random.Random, count: int, letters: str = "abcdefghijklmnop"
) -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(count)]


def random_text(
    rng: random.Random, count: int, letters: str = "abcdefghijklmnop"
) -> str:
    return " ".join(random_words(rng, count, letters))


def bag(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of row tuples."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def uses_python_udf(df: DataFrame) -> bool:
    return any(
        node in executed_plan(df) for node in ("EvalPython", "InArrow", "InPandas")
    )
