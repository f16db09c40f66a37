"""Lookup table mapping the first two digits of a municipality code to its state."""

from pyspark.sql import DataFrame, SparkSession

from darkhours.sources.frames import create_local_df

STATE_PREFIXES_SCHEMA = "state_prefix bigint, state_code string"

# The official two-digit codes of the Brazilian states and the federal district.
BRAZILIAN_STATES = {
    11: "RO",
    12: "AC",
    13: "AM",
    14: "RR",
    15: "PA",
    16: "AP",
    17: "TO",
    21: "MA",
    22: "PI",
    23: "CE",
    24: "RN",
    25: "PB",
    26: "PE",
    27: "AL",
    28: "SE",
    29: "BA",
    31: "MG",
    32: "ES",
    33: "RJ",
    35: "SP",
    41: "PR",
    42: "SC",
    43: "RS",
    50: "MS",
    51: "MT",
    52: "GO",
    53: "DF",
}


def read_state_prefixes(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read the lookup table from Parquet, defaulting to the Brazilian states if no path is given."""
    if path is not None:
        return spark.read.schema(STATE_PREFIXES_SCHEMA).parquet(path)
    records = [
        {"state_prefix": prefix, "state_code": code}
        for prefix, code in BRAZILIAN_STATES.items()
    ]
    return create_local_df(spark, records, STATE_PREFIXES_SCHEMA)
