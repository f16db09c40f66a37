"""Test which column type changes are accepted in each layout. The corruption is synthetic."""

import pyarrow.parquet
import pytest
from pyspark.sql import functions as F

from darkhours import ReleaseHistory, backfill, ingest, profile, read_release
from darkhours.errors import RejectedRelease
from darkhours.operators.validation import require_loadable
from darkhours.sources.layouts import LEGACY, NEW
from tests.builders import get_source_column, outage, collect_sorted_tuples

OUTAGES = [
    outage("007", utility_id=12_345_678_000_199, feeder="01"),
    outage("008", seconds=61, unit_id=2**53 + 1, feeder=None),
    outage("009", ended_at=None, unit_id=11, feeder="02"),
]

LOSSY_CASTS = [
    ("started_at", "date({})", "bad_type", 3),
    ("ended_at", "date({})", "bad_type", 2),
    ("started_at", "double(unix_timestamp({}))", "bad_type", 3),
    ("ended_at", "unix_timestamp({})", "bad_type", 2),
    ("ended_at", "int(NULL)", "bad_type", 0),
    ("outage_code", "bigint({})", "bad_type", 3),
    ("feeder", "array({})", "bad_type", 3),
    ("affected", "{} > 0", "bad_type", 3),
    ("utility_id", "float({})", "bad_value", 1),
    ("unit_id", "double({})", "bad_value", 1),
    ("active", "double('NaN')", "bad_value", 3),
    ("feeder", "unhex('FF')", "bad_value", 3),
]

LOSSLESS_CASTS = {
    "started_at": "string({})",
    "ended_at": "timestamp({})",
    "utility_id": "double({})",
    "unit_id": "CAST({} AS decimal(20, 2))",
    "affected": "tinyint({})",
    "active": "float({})",
    "feeder": "binary({})",
    "outage_type": "int(NULL)",
}


@pytest.fixture(params=[LEGACY, NEW], ids=lambda layout: layout.name)
def original(request, make_release):
    return make_release(request.param, OUTAGES)


@pytest.fixture
def retyped(spark, original, tmp_path):
    def cast_columns(**expressions: str):
        columns = {
            get_source_column(original.layout, field): sql
            for field, sql in expressions.items()
        }
        df = original.raw.withColumns(
            {c: F.expr(sql.format(c)) for c, sql in columns.items()}
        )
        df.write.parquet(path := str(tmp_path / "-".join(expressions) / "outages_2026"))
        return read_release(spark, path)

    return cast_columns


@pytest.mark.parametrize(("field", "expression", "kind", "values"), LOSSY_CASTS)
def test_rejects_lossy_cast_and_reports_source_column(
    retyped, states, field, expression, kind, values
):
    release = retyped(**{field: expression})
    column = get_source_column(release.layout, field)
    with pytest.raises(RejectedRelease, match=f"{kind}:{column}") as exc_info:
        require_loadable(release, states)
    assert [issue[:3] for issue in exc_info.value.damage] == [(column, kind, values)]


def test_lossless_casts_preserve_original_rows(original, retyped, states):
    release = retyped(**LOSSLESS_CASTS)
    assert require_loadable(release, states) == require_loadable(original, states)
    assert release.rows.dtypes == original.rows.dtypes
    assert collect_sorted_tuples(release.rows) == collect_sorted_tuples(original.rows)


def test_timestamp_type_change_does_not_duplicate_facts_or_block_profiling(
    original, retyped, store, states
):
    corrupt_releases = [
        retyped(started_at="date({})"),
        retyped(ended_at="unix_timestamp({})"),
    ]
    for release in corrupt_releases:
        with pytest.raises(RejectedRelease):
            backfill(store, ReleaseHistory([original, release]), states)
    ingest(store, [original], states)
    files_before = store.facts.read().inputFiles()
    for release in corrupt_releases:
        with pytest.raises(RejectedRelease):
            ingest(store, [release], states)
    assert store.facts.read().inputFiles() == files_before
    errors_df = store.ledger.read().selectExpr(
        "run_id", "regexp_substr(error, 'bad_type.*') AS fault"
    )
    start_error = "bad_type:datiniciointerrupcao (date for timestamp_ntz)"
    end_error = "bad_type:datfiminterrupcao (bigint for timestamp_ntz)"
    reported_errors = [
        error and error.split(",")[0] for _, error in collect_sorted_tuples(errors_df)
    ]
    assert reported_errors == [start_error, end_error, None, start_error, end_error]
    assert profile(corrupt_releases, "overview").count() == 2


@pytest.mark.parametrize("odd_file", ["0.parquet", "z.parquet"])
def test_rejects_release_when_one_file_is_missing_a_column(
    spark, original, states, tmp_path, odd_file
):
    column = get_source_column(original.layout, "feeder")
    original.raw.write.parquet(release_dir := str(tmp_path / "outages_2026"))
    pyarrow.parquet.write_table(
        original.raw.drop(column).toArrow(), f"{release_dir}/{odd_file}"
    )
    with pytest.raises(
        RejectedRelease, match=rf"mixed_files:{column} \(missing or string\)"
    ):
        require_loadable(read_release(spark, release_dir), states)


def test_allows_schema_differences_in_unused_columns(spark, original, states, tmp_path):
    original.raw.write.parquet(release_dir := str(tmp_path / "outages_2026"))
    original.raw.withColumn("remark", F.lit("")).write.mode("append").parquet(
        release_dir
    )
    assert require_loadable(read_release(spark, release_dir), states).rows_read == 6
