"""Generate synthetic releases with far more data quality issues than real ones.

Keys have low cardinality so that they collide within and across releases. Every optional field
is sometimes null, and months, customer totals, counts and durations cover all known anomalies.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow
import pyarrow.parquet

from darkhours.rules import NO_EXCLUSION
from darkhours.sources.layouts import LEGACY, NEW
from tests.builders import outage, write_release

_UNIT_IDS = [0, *range(1, 27), 2**40]
_NAMES = [
    None,
    "",
    " Vale ",
    "\u00a0vale\u2003",
    "Vale\t",
    "Ágata",
    "\U0001f4a1",
    "\uffee",
]
_CAUSES = [None, "", "\\N", "NULL", "Ação - Poda", "ACAO;PODA", "Ação ;\tpoda"]
_CAUSES += ['"a",\r\nb\\']
_DURATIONS_SECONDS = [
    -90,
    -30,
    0,
    29.9,
    30,
    60,
    60.5,
    76,
    3600,
    3616,
    7200,
    9000,
    604_800,
    604_861,
]
_MUNICIPALITIES = [None, -123456, 0, 999_999, 1_000_000, 3_550_308, 9_999_999, 10**7]
_MISSING_MONTH = (2025, 4)


def _make_outage_row(rng: random.Random, year: int, month: int, unit_id: int) -> dict:
    start = datetime(year, month, rng.choice([1, 9]), 2, 30, rng.choice([0, 50]))
    if rng.random() < 0.1:
        start = (start.replace(day=1) - timedelta(days=1)).replace(day=start.day)
    base_active = {5: 60, 6: 0, 7: 500 if month > 3 else 5000}.get(unit_id, 1000)
    feeders = [None, "", f"F{unit_id // 2}", f"F{(unit_id + 1) // 2}", "F1 "]
    return (
        outage(
            code=rng.choice(["1", "01", "2"]),
            start=start,
            seconds=rng.choices(
                _DURATIONS_SECONDS, weights=[2] * 8 + [12] * 4 + [1] * 2
            )[0],
            utility_id=_get_utility_id(unit_id) if rng.random() > 0.003 else 7,
            utility_code=rng.choice(_NAMES),
            utility_name=rng.choice(_NAMES),
            unit_id=unit_id,
            unit_name=rng.choice(_NAMES[: 1 + (unit_id + year) % len(_NAMES)]),
            feeder=rng.choice(feeders[: 2 + unit_id % 4]),
            declared_year=year,
            declared_month=rng.choices([month, 13, 0], weights=[98, 1, 1])[0],
            affected=0 if unit_id == 8 else rng.choice([0, 1, 1, 50, 50, 60, 400, -1]),
            active=rng.choices(
                [base_active, base_active + 1, None, 9000, -5], [70, 12, 10, 6, 2]
            )[0],
            outage_type=rng.choice([None, "Agendada", "Imprevista"]),
            cause=rng.choice(_CAUSES),
            cause_group=rng.choice([None, "Vento"]),
            cause_detail=rng.choice(_CAUSES),
            motive=rng.choice([None, 0, 3]),
            municipality=rng.choice(_MUNICIPALITIES),
            exclusion_reason=rng.choice(
                [None, NO_EXCLUSION, NO_EXCLUSION + " ", "Temporal"]
            ),
            event_code=rng.choice([None, "E1"]),
        )
        | rng.choices(
            [{}, {"started_at": None}, {"ended_at": None}], weights=[94, 3, 3]
        )[0]
    )


def _get_utility_id(unit_id: int) -> int:
    return 11 if unit_id <= 20 else 10**14 + unit_id % 2


def _make_year_rows(rng: random.Random, year: int, n_months: int) -> list[dict]:
    rows = []
    for month in range(1, n_months + 1):
        missing_utilities = {_get_utility_id(22)} if month in (2, 7) else set()
        for unit_id in _UNIT_IDS:
            is_retired = unit_id == 9 and (year, month) > (2026, 1)
            skip_month = rng.random() < (0.8 if (year, month) == (2026, 8) else 0.04)
            if (
                (year, month) == _MISSING_MONTH
                or _get_utility_id(unit_id) in missing_utilities
                or is_retired
                or skip_month
            ):
                continue
            batch = [
                _make_outage_row(rng, year, month, unit_id)
                for _ in range(rng.randint(2, 8))
            ]
            for row in batch:
                if rng.random() < 0.9:
                    row["outage_code"] += f"/{unit_id}"
                if year == 2026 and month >= 5 and unit_id % 5:
                    row["affected"] *= 4 * month
            rows += batch
    return rows + rng.sample(rows, 40)


def _make_earlier_release_rows(rng: random.Random, rows: list[dict]) -> list[dict]:
    overrides = [
        {},
        {},
        {},
        {"affected": 7},
        {"feeder": "X"},
        {"declared_month": 11},
        {"active": 3},
    ]
    return [
        row | rng.choice(overrides)
        for row in rows[: len(rows) * 3 // 4]
        if rng.random() < 0.9
    ]


def _is_valid_row(row: dict) -> bool:
    has_known_state = row["municipality"] != 9_999_999
    has_expected_utility = row["utility_id"] == _get_utility_id(row["unit_id"])
    return has_known_state and has_expected_utility and 1 <= row["declared_month"] <= 12


def write_dirty_data(output_dir: Path, seed: int = 1, loadable: bool = False) -> None:
    """Write all outage tables and the state prefix lookup table.

    If ``loadable`` is true, only the faulty release fails ingest validation.
    """
    rng = random.Random(seed)
    rows_by_year = {
        2024: _make_year_rows(rng, 2024, 12),
        2025: _make_year_rows(rng, 2025, 12),
        2026: _make_year_rows(rng, 2026, 8),
    }
    for year, raw_rows in rows_by_year.items():
        rows = list(filter(_is_valid_row, raw_rows)) if loadable else raw_rows
        layout = NEW if year == 2026 else LEGACY
        write_release(output_dir / f"outages_{year}.parquet", layout, rows)
        write_release(
            output_dir / f"outages_{year}_prior.parquet",
            layout,
            _make_earlier_release_rows(rng, rows),
        )
    corruptions = [
        {},
        *(
            {field: None}
            for field in ("utility_id", "unit_id", "outage_code", "affected")
        ),
        {"declared_year": None},
        *(
            {"started_at": text}
            for text in ("", "2026-02-30 08:00:00", "2026-1-1 8:00:00")
        ),
        *(
            {"ended_at": text}
            for text in ("2026-01-01 08:00:00\n", "2026-01-01T08:00:00")
        ),
    ]
    faulty_rows = [row | rng.choice(corruptions) for row in rows_by_year[2026][:300]]
    write_release(output_dir / "outages_2026_faulty.parquet", NEW, faulty_rows)
    write_release(
        output_dir / "outages_2026_first.parquet",
        NEW,
        _make_earlier_release_rows(rng, rows),
    )
    prefixes = pyarrow.table(
        {"state_prefix": [10, 35, 3], "state_code": ["AA", " b", "CC"]}
    )
    pyarrow.parquet.write_table(prefixes, output_dir / "state_prefixes.parquet")
