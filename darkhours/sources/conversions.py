"""Rules for lossless column type conversions.

A successful cast does not prove the data is intact. A date casts to a timestamp and a number to a
string code, but the time of day and leading zeros were already lost upstream. Timestamps and codes
are in the fact key, so loading them would duplicate every outage. Types are checked before casting.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from darkhours.functions.times import parse_timestamp

TIMESTAMP_TYPE = "timestamp_ntz"

# A floating-point type represents every integer below its limit exactly and may round larger ones.
_EXACT_INTEGER_LIMITS = {"float": 2**24, "double": 2**53}


class Conversion(NamedTuple):
    """A column's ``value`` in the target type, with an optional per-row ``is_lost`` flag."""

    value: Column
    is_lost: Column | None = None


def build_conversion(
    column_name: str, source_type: str, target_type: str
) -> Conversion | None:
    """Return a column's conversion from ``source_type`` to ``target_type``, or None if unsupported.

    - Integers accept any numeric type or a string, provided each value is integral and exact.
    - Strings accept UTF-8 bytes.
    - Timestamps accept strings, where unparseable values fail a separate validation rule, and
      instants, which are read as wall-clock times in the session time zone.
    """
    column = F.col(column_name)
    base_type = source_type.partition("(")[0]
    match base_type, target_type:
        case _ if source_type == target_type:
            return Conversion(column)
        case ("tinyint" | "smallint" | "int", "bigint") | (
            "timestamp",
            "timestamp_ntz",
        ):
            return Conversion(column.cast(target_type))
        case "string", "timestamp_ntz":
            return Conversion(parse_timestamp(column_name))
        case "string", "bigint":
            value = column.try_cast(target_type)
        case "decimal" | "float" | "double", "bigint":
            is_exact = (
                F.abs(column) < _EXACT_INTEGER_LIMITS[base_type]
                if base_type in _EXACT_INTEGER_LIMITS
                else True
            )
            value = F.when(
                (column.try_cast(target_type) == column) & is_exact,
                column.cast(target_type),
            )
        case "binary", "string":
            value = F.try_validate_utf8(column.cast(target_type))
        case _:
            return None
    return Conversion(value, column.isNotNull() & value.isNull())
