"""Readers for the yearly outage release files."""

import re
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, Row, SparkSession

from darkhours.concurrency import computed_once, map_concurrently
from darkhours.errors import (
    ColumnDefect,
    InvalidRequest,
    RejectedRelease,
    UnreadableRelease,
)
from darkhours.functions.periods import period_from_timestamp
from darkhours.functions.times import has_start_and_end
from darkhours.sources.corruption import (
    READ_ERRORS,
    find_corrupt_file,
    get_corruption_reason,
    create_checksum_reader,
)
from darkhours.sources.files import get_input_paths, group_by_schema, literally
from darkhours.sources.frames import union_with_label, union_all
from darkhours.sources.layouts import NEW, Layout, recognize_layout

# Exceeds the number of month pairs in 80 years, so only corrupt timestamps can reach this limit.
MAX_MONTH_PAIRS = 1_000_000


@dataclass(frozen=True)
class Span:
    """Counts of a release's timestamped rows, keyed by (start month, period)."""

    rows: Mapping[tuple[int, int], int]

    @property
    def total(self) -> int:
        """Total row count."""
        return sum(self.rows.values())

    @property
    def start_months(self) -> set[int]:
        """Distinct outage start months. Facts can overlap across releases only in these months."""
        return {start_month for start_month, _ in self.rows}

    def start_month_rows(self) -> Counter[int]:
        """Return the row count per start month."""
        counts = Counter()
        for (start_month, _), row_count in self.rows.items():
            counts[start_month] += row_count
        return counts

    def period_rows(self, except_started_in: Collection[int] = ()) -> Counter[int]:
        """Return the row count per period, an upper bound on that period's fact count."""
        counts = Counter()
        for (start_month, period), row_count in self.rows.items():
            if start_month not in except_started_in:
                counts[period] += row_count
        return counts

    def up_to(self, cutoff: int | None) -> "Span":
        """Return a span that excludes periods after ``cutoff``."""
        if cutoff is None:
            return self
        return Span(
            {
                months: count
                for months, count in self.rows.items()
                if months[1] <= cutoff
            }
        )


@dataclass(frozen=True, eq=False)
class Release:
    """A published dataset containing one year of outages."""

    name: str
    path: str
    layout: Layout
    raw: DataFrame
    stated_year: int | None = None

    @property
    def year(self) -> int | None:
        """The explicitly provided year, falling back to the last year in the name, if any."""
        name_years = [
            int(year) for year in re.findall(r"(?<!\d)(?:19|20)\d\d(?!\d)", self.name)
        ]
        return (
            name_years[-1]
            if name_years and self.stated_year is None
            else self.stated_year
        )

    def require_year_in(self, span: Span) -> None:
        """Raise if the year was inferred from the name and the span only covers other years."""
        years = {period // 100 for period in span.period_rows()}
        if (
            self.stated_year is None
            and self.year is not None
            and years
            and self.year not in years
        ):
            raise InvalidRequest(
                f"{self.name} has no period in {self.year}; state its year"
            )

    def require_uniform_files(self) -> None:
        """Reject the release if its files differ in the presence or type of a required column."""
        spark = self.raw.sparkSession
        files = get_input_paths(self.raw)
        if len(files) < 2:
            return
        groups, unreadable = group_by_schema(spark, files)
        if unreadable:
            raise RejectedRelease(self.name, {"unreadable_file": len(unreadable)})
        sample_dfs = [
            _read_parquet(spark, self.name, literally(group[0]))
            for group in groups
            if len(groups) > 1
        ]
        schemas = [
            {name.lower(): dtype for name, dtype in df.dtypes} for df in sample_dfs
        ]
        defects = []
        for column in self.layout.loaded_columns:
            if len(dtypes := {schema.get(column, "missing") for schema in schemas}) > 1:
                defects.append(
                    ColumnDefect(
                        column, "mixed_files", detail=" or ".join(sorted(dtypes))
                    )
                )
        if defects:
            raise RejectedRelease(self.name, {}, defects)

    @cached_property
    def as_published(self) -> DataFrame:
        """All rows with canonical column names. Unparseable values are left unchanged."""
        return self.layout.rename(self.raw)

    @cached_property
    def rows(self) -> DataFrame:
        """All rows with canonical column names and types, plus a ``period`` column."""
        return self.layout.conform(self.as_published)

    @computed_once
    def span(self) -> Span:
        """The months covered by the release, computed in one scan of its timestamp columns."""
        counts_df = (
            self.rows.filter(has_start_and_end())
            .groupBy(period_from_timestamp("started_at"), "period")
            .count()
        )
        pairs = self.collect_month_pairs(counts_df)
        return Span(
            {(start, period): count for start, period, count in pairs if period}
        )

    def collect_month_pairs(self, counts_df: DataFrame) -> list[Row]:
        """Collect an aggregate by start month and period, rejecting the release if it is too large."""
        pairs = counts_df.take(MAX_MONTH_PAIRS + 1)
        if len(pairs) > MAX_MONTH_PAIRS:
            raise RejectedRelease(
                self.name, {"too_many_month_pairs": counts_df.count()}
            )
        return pairs


def read_release(spark: SparkSession, path: str, year: int | None = None) -> Release:
    """Read a Parquet file or directory as a release named after it.

    ``year`` selects the periods on which an ingest runs detection; by default it is inferred from
    the name. Raises :class:`~darkhours.errors.UnknownLayout` if the columns match neither layout,
    and :class:`~darkhours.errors.UnreadableRelease` if Spark cannot infer a schema from the footer.
    """
    name = PurePosixPath(path).name.removesuffix(".parquet")
    raw_df = _read_parquet(spark, name, path)
    return Release(name, path, recognize_layout(raw_df.columns), raw_df, year)


def _read_parquet(
    spark: SparkSession, name: str, *paths: str, **options: bool
) -> DataFrame:
    try:
        return create_checksum_reader(spark).options(**options).parquet(*paths)
    except READ_ERRORS as error:
        if reason := get_corruption_reason(error):
            raise UnreadableRelease(name, paths[0], reason) from error
        raise


@contextmanager
def rejecting_corrupt_files(*releases: Release) -> Iterator[None]:
    """Re-raise errors from corrupt release files as :class:`~darkhours.errors.UnreadableRelease`."""
    try:
        yield
    except READ_ERRORS as error:
        for release in releases:
            if path := find_corrupt_file(error, get_input_paths(release.raw)):
                raise UnreadableRelease(
                    release.name, path, get_corruption_reason(error)
                ) from error
        raise


def read_release_files(
    spark: SparkSession, paths: Sequence[str], layout: Layout = NEW
) -> Release:
    """Read files that share a schema as one release, assuming ``layout`` without validating it."""
    name = PurePosixPath(paths[0]).name
    raw_df = _read_parquet(
        spark, name, *map(literally, paths), recursiveFileLookup=True
    )
    return Release(name, paths[0], layout, raw_df)


def read_releases(
    spark: SparkSession, paths: Sequence[str], years: Sequence[int] | None = None
) -> list[Release]:
    """Read releases concurrently, preserving order. If given, ``years`` needs one entry per path."""
    if years is not None and len(years) != len(paths):
        raise InvalidRequest(
            f"{len(paths)} releases need as many years, not {len(years)}"
        )
    path_year_pairs = zip(paths, years or [None] * len(paths))
    return map_concurrently(
        spark, lambda pair: read_release(spark, *pair), path_year_pairs
    )


def map_and_union_releases(
    releases: Sequence[Release], transform: Callable[[Release], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to each release and union the results, adding a ``release_name`` column."""
    results = map_concurrently(releases[0].raw.sparkSession, transform, releases)
    return union_all(
        union_with_label("release_name", {release.name: df})
        for release, df in zip(releases, results)
    )
