"""Storage layer for the tables of an outage history."""

import uuid
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkhours import schemas
from darkhours.concurrency import run_concurrently
from darkhours.sources.clustering import (
    FileStep,
    UnitSizes,
    repartition_for_write,
    file_rows,
)
from darkhours.sources.folders import Folder
from darkhours.sources.ledger import Ledger
from darkhours.sources.tables import MultiTableTransaction, VersionedTable


class Store:
    """A directory containing the fact table, dimension tables, derived tables and run ledger."""

    def __init__(self, spark: SparkSession, root: str, draft_id: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._drafts = MultiTableTransaction(
            Folder(spark, f"{self.root}/_published"), draft_id
        )
        self.ledger = Ledger(spark, f"{self.root}/runs")
        self.tables = {"runs": self.ledger.table}
        self.facts = self._table("facts", schemas.FACTS_SCHEMA, "period")
        self.utilities = self._table("utilities", schemas.UTILITIES_SCHEMA)
        self.last_submissions = self._table(
            "last_submissions", schemas.LAST_SUBMISSIONS_SCHEMA
        )
        self.units = self._table("units", schemas.UNITS_SCHEMA)
        self.municipalities = self._table(
            "municipalities", schemas.MUNICIPALITIES_SCHEMA
        )
        self.customers = self._table("customers", schemas.CUSTOMERS_SCHEMA)
        self.reconfigurations = self._table(
            "reconfigurations", schemas.RECONFIGURATIONS_SCHEMA
        )
        self.rollup = self._table("rollup", schemas.ROLLUP_SCHEMA)
        self.indicators = self._table("indicators", schemas.INDICATORS_SCHEMA)
        self.detections = self._table(
            "detections", schemas.DETECTIONS_SCHEMA, "run_id", "period"
        )
        self.seasonal_index = self._table(
            "seasonal_index", schemas.SEASONAL_INDEX_SCHEMA, "run_id", "period"
        )
        self.outbox = self._table("outbox", schemas.OUTBOX_SCHEMA, "run_id")

    def _table(self, name: str, schema: str, *partition_by: str) -> VersionedTable:
        path = f"{self.root}/{name}"
        self.tables[name] = VersionedTable(
            self.spark, path, schema, partition_by, self._drafts
        )
        return self.tables[name]

    def draft(self) -> "Store":
        """Begin a transaction: return a store whose writes are isolated until :meth:`publish`."""
        return Store(self.spark, self.root, uuid.uuid4().hex)

    def publish(self) -> None:
        """Atomically commit all writes in this draft."""
        self._drafts.publish()

    def write_facts(
        self,
        facts_df: DataFrame,
        period_counts: Mapping[int, int],
        unit_sizes: UnitSizes | None = None,
        assign_seq: FileStep | None = None,
    ) -> None:
        """Overwrite the fact partitions in ``period_counts`` (period to estimated row count).

        If ``assign_seq`` is given, all stages of an outage are colocated in one file, where it
        assigns their ``seq``.
        """
        key = schemas.FACT_KEY if assign_seq is None else schemas.STAGE_KEY
        partitioned_df = repartition_for_write(
            facts_df, period_counts, key, unit_sizes, assign_seq
        )
        self.facts.write(
            partitioned_df, replacing=[(period,) for period in period_counts]
        )

    def write_indicators(self, indicators_df: DataFrame, estimated_rows: int) -> None:
        """Overwrite the indicators, range-partitioned by unit. ``estimated_rows`` sets the file count."""
        num_files = estimated_rows // file_rows(self.spark, estimated_rows) + 1
        partitioned_df = (
            indicators_df.repartitionByRange(num_files, "unit_id")
            if num_files > 1
            else indicators_df
        )
        self.indicators.write(
            partitioned_df.coalesce(num_files).sortWithinPartitions(
                *schemas.UNIT_MONTH_KEY
            )
        )

    def write_verdicts(
        self,
        run_id: int,
        detections_df: DataFrame,
        index_df: DataFrame,
        period_counts: Mapping[int, int],
    ) -> None:
        """Overwrite one run's detections and seasonal index for the periods in ``period_counts``."""

        def overwrite(table: VersionedTable, df: DataFrame) -> None:
            partitions = [(run_id, period) for period in period_counts]
            table.write(df.withColumn("run_id", F.lit(run_id)), replacing=partitions)

        run_concurrently(
            self.spark,
            lambda: overwrite(
                self.detections,
                repartition_for_write(detections_df, period_counts, ["unit_id"]),
            ),
            lambda: overwrite(self.seasonal_index, index_df),
        )

    def serving_runs(self, run_ids: Collection[int]) -> dict[int, int]:
        """Map each period to its latest detection run in ``run_ids``, without reading data files."""
        partitions = sorted(
            tuple(map(int, values)) for values in self.detections.partitions()
        )
        return {period: run_id for run_id, period in partitions if run_id in run_ids}

    def superseded_paths(self) -> list[str]:
        """List the superseded directories of all tables. The library never deletes them."""
        return [
            path for table in self.tables.values() for path in table.superseded_paths()
        ]
