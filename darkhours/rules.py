"""Thresholds and constants for the outage analysis."""

from dataclasses import dataclass

# Sentinel values and code ranges in the published files.
PLACEHOLDER_UNIT = 0
NO_EXCLUSION = "Não houve Expurgo"
MUNICIPALITY_MIN = 1_000_000
MUNICIPALITY_MAX = 9_999_999
TAX_ID_DIGITS = 14

# Detection outcomes. A drop is informational and does not count as an alert.
STATUSES = (
    "evaluated",
    "absent",
    "no_baseline",
    "invalid_unit",
    "low_coverage",
    "active_outlier",
    "bad_denominator",
)
SEVERITIES = ("high", "moderate", "normal", "drop")
ALERT_SEVERITIES = ("high", "moderate")
ABSENCE_REASONS = ("utility_absent", "unit_retired", "unit_isolated")


@dataclass(frozen=True)
class Rules:
    """All tunable thresholds. Override them by keyword, e.g. ``Rules(high_fence=4.0)``."""

    # Longer outages are counted as suspicious but not filtered out.
    long_outage_minutes: int = 10_080

    # A customer count is an outlier if it differs from the yearly median by more than this factor.
    active_outlier_ratio: float = 3.0
    # A reconfiguration is a level shift beyond this ratio, with this many months on each side.
    level_shift_ratio: float = 2.0
    level_shift_months: int = 2

    # Minimum unit coverage, relative to the most complete period and to a utility's usual fleet.
    min_period_coverage: float = 0.5
    min_utility_coverage: float = 0.5

    # Minimum baseline points and active customers required to evaluate a unit.
    min_baseline_points: int = 12
    min_active: int = 100

    # Fences are multiples of the IQR above Q3; the drop threshold is a fraction of the median.
    moderate_fence: float = 1.5
    high_fence: float = 3.0
    drop_share: float = 0.25

    # Reporting months in the lookback window that make a unit expected; absent months that retire it.
    expected_months: int = 6
    expected_window: int = 12
    retired_after_months: int = 3

    # A month is concentrated when its top N outages account for this share of its customer-hours.
    top_events: int = 5
    concentrated_share: float = 0.7

    # Minimum share of alerting units, and minimum fleet size, for a regional event.
    regional_saturation: float = 0.5
    regional_fleet: int = 10

    # Share of a fleet that must match across years to report a change, and to consider it complete.
    min_overlap: float = 0.5
    full_overlap: float = 0.95

    # Major event day fence, in IQRs above a utility's earlier days, and the history it requires.
    major_day_fence: float = 3.0
    min_history_days: int = 12

    # Consecutive months with an alert required to flag a recurrence.
    recurrence_months: int = 3

    # First period with usable feeder codes and recorded exclusions.
    new_layout_since: int = 202601


DEFAULT_RULES = Rules()
