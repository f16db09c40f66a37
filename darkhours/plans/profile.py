"""Profile releases to assess their data quality before loading."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from darkhours.errors import InvalidRequest
from darkhours.functions.domain import municipality_prefix
from darkhours.operators.profiling import (
    customer_counts,
    keys,
    series,
    sketches,
    structure,
    values,
)
from darkhours.schemas import OUTAGE_KEY, STAGE_KEY
from darkhours.sources.layouts import CAUSE_LEVELS, NEW
from darkhours.sources.releases import Release, map_and_union_releases

Profile = Callable[[Release], DataFrame]


def _make_row_profile(
    profile_fn: Callable[[DataFrame], DataFrame], new_layout_only: bool = False
) -> Profile:
    def profile_release(release: Release) -> DataFrame:
        if new_layout_only and release.layout is not NEW:
            raise InvalidRequest(
                f"{release.name} is a legacy release and lacks these fields"
            )
        return profile_fn(release.rows)

    return profile_release


def _profile_candidate_keys(release: Release) -> DataFrame:
    candidates = {
        "code": ["utility_id", "outage_code"],
        "start": OUTAGE_KEY,
        "unit": [*OUTAGE_KEY, "unit_id"],
        "feeder": [*OUTAGE_KEY, "feeder"],
        "full": STAGE_KEY,
    }
    if release.layout is NEW:
        candidates["event"] = [
            "utility_id",
            "event_code",
            "occurrence_code",
            "outage_code",
        ]
    return keys.profile_candidate_keys(release.rows, candidates)


def _profile_value_frequencies(release: Release) -> DataFrame:
    if release.layout is NEW:
        df = release.rows.withColumn("state_prefix", municipality_prefix())
        return values.compute_value_frequencies(
            df, "outage_type", "exclusion_reason", "state_prefix"
        )
    return values.compute_value_frequencies(
        release.rows, "outage_type", "motive", "cause"
    )


def _profile_cause_cardinality(release: Release) -> DataFrame:
    if release.layout is NEW:
        return values.count_distinct_values(release.rows, *CAUSE_LEVELS)
    causes_df = values.count_cause_spellings(release.rows).selectExpr(
        "*", "normalized AS cause_normalized"
    )
    return values.count_distinct_values(causes_df, "cause", "cause_normalized")


PROFILES: dict[str, Profile] = {
    "overview": structure.release_profile,
    "keys": _profile_candidate_keys,
    "repeats": _make_row_profile(
        partial(keys.duplicate_profile, key=OUTAGE_KEY, by="utility_id")
    ),
    "values": _profile_value_frequencies,
    "causes": _profile_cause_cardinality,
    "lengths": _make_row_profile(series.duration_profile),
    "lengths-by-utility": _make_row_profile(sketches.duration_quantiles),
    "dec": _make_row_profile(
        lambda df: series.compute_dec_quantiles(series.build_raw_series(df))
    ),
    "bounds": _make_row_profile(
        partial(customer_counts.bound_violations, part="affected", whole="active")
    ),
    "counts": _make_row_profile(customer_counts.mode_range),
    "count-stability": _make_row_profile(customer_counts.stability),
    "count-outliers": _make_row_profile(customer_counts.outlier_report),
    "exclusions": _make_row_profile(values.exclusion_profile, new_layout_only=True),
    "municipalities": _make_row_profile(
        values.municipality_profile, new_layout_only=True
    ),
}


def profile(releases: Sequence[Release], name: str) -> DataFrame:
    """Run one of :data:`PROFILES` on each release and union the results, labeled by ``release_name``."""
    if name not in PROFILES:
        raise InvalidRequest(
            f"There is no profile {name!r}; choose from {list(PROFILES)}"
        )
    return map_and_union_releases(releases, PROFILES[name])
