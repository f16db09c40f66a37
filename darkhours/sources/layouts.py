"""The regulator's two outage file layouts and their mappings to canonical field names."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darkhours.errors import ColumnDefect, UnknownLayout
from darkhours.functions.periods import period_from_year_month, period_from_timestamp
from darkhours.sources.conversions import TIMESTAMP_TYPE, build_conversion

# Fields that are optional for a load because no stored table depends on them.
_UNLOADED_FIELDS = (
    "published_on",
    "file_year",
    "substation",
    "voltage",
    "device",
    "locality",
    "motive",
)


@dataclass(frozen=True)
class Layout:
    """A source layout: its identifying columns, and each column's canonical name and type."""

    name: str
    markers: tuple[str, ...]
    columns: Mapping[str, tuple[str, str]]

    @property
    def field_schema(self) -> str:
        """The declared schema as a DDL string with canonical field names."""
        return ", ".join(f"{field} {dtype}" for field, dtype in self.columns.values())

    def rename(self, raw_df: DataFrame) -> DataFrame:
        """Rename known columns to canonical names, keeping order, values and unknown columns."""
        field_names = {column: field for column, (field, _) in self.columns.items()}
        names = (
            field_names.get(name.lower(), f"extra_{index}")
            for index, name in enumerate(raw_df.columns)
        )
        return raw_df.toDF(*names)

    def conform(self, renamed_df: DataFrame) -> DataFrame:
        """Cast each field to its declared type and add ``period``.

        Missing fields and unconvertible values become null, so an invalid file can still be
        profiled; a load rejects it based on :meth:`damage`. The new layout declares the period
        explicitly; for the legacy layout it is derived from the start time.
        """
        source_types = dict(renamed_df.dtypes)
        casts = {}
        for field, dtype in self.columns.values():
            if source_types.get(field) != dtype:
                conversion = build_conversion(
                    field, source_types.get(field, "void"), dtype
                )
                casts[field] = (
                    F.lit(None).cast(dtype) if conversion is None else conversion.value
                )
        typed_df = renamed_df.withColumns(casts) if casts else renamed_df
        if self is LEGACY:
            return typed_df.withColumn("period", period_from_timestamp("started_at"))
        return typed_df.withColumn(
            "period", period_from_year_month("declared_year", "declared_month")
        )

    @property
    def loaded_columns(self) -> list[str]:
        """The source column names required for a load."""
        return [column for column, _, _ in self._loaded()]

    @property
    def loaded_fields(self) -> list[str]:
        """The canonical field names required for a load."""
        return [field for _, field, _ in self._loaded()]

    def misfits(self, renamed_df: DataFrame) -> dict[str, Column]:
        """Return a predicate flagging lost values for each required column whose cast may be lossy."""
        source_types = dict(renamed_df.dtypes)
        predicates = {}
        for column, field, dtype in self._loaded():
            conversion = build_conversion(field, source_types.get(field, dtype), dtype)
            predicates[column] = (
                F.isnotnull(field) if conversion is None else conversion.is_lost
            )
        return {
            column: predicate
            for column, predicate in predicates.items()
            if predicate is not None
        }

    def damage(
        self, renamed_df: DataFrame, invalid_counts: Mapping[str, int]
    ) -> list[ColumnDefect]:
        """Return defects in the required columns, given counts of rows flagged by :meth:`misfits`.

        Writers may assign any type to an all-null column, so that is a defect only for timestamps.
        """
        source_types = dict(renamed_df.dtypes)
        defects = []
        for column, field, dtype in self._loaded():
            count = invalid_counts.get(column, 0)
            if field not in source_types:
                defects.append(
                    ColumnDefect(column, "missing_column", detail=f"needed as {field}")
                )
            elif build_conversion(field, source_types[field], dtype) is None and (
                count or dtype == TIMESTAMP_TYPE
            ):
                defects.append(
                    ColumnDefect(
                        column, "bad_type", count, f"{source_types[field]} for {dtype}"
                    )
                )
            elif count:
                defects.append(ColumnDefect(column, "bad_value", count))
        return defects

    def _loaded(self) -> list[tuple[str, str, str]]:
        entries = [
            (column, field, dtype) for column, (field, dtype) in self.columns.items()
        ]
        return [entry for entry in entries if entry[1] not in _UNLOADED_FIELDS]


# The source columns of each layout, in file order.
LEGACY = Layout(
    name="legacy",
    markers=("numordeminterrupcao", "ideconjuntounidadeconsumidora"),
    columns={
        "datgeracaoconjuntodados": ("published_on", "date"),
        "ideconjuntounidadeconsumidora": ("unit_id", "bigint"),
        "dscconjuntounidadeconsumidora": ("unit_name", "string"),
        "dscalimentadorsubestacao": ("feeder", "string"),
        "dscsubestacao": ("substation", "string"),
        "numordeminterrupcao": ("outage_code", "string"),
        "dsctipointerrupcao": ("outage_type", "string"),
        "idemotivointerrupcao": ("motive", "bigint"),
        "datiniciointerrupcao": ("started_at", "timestamp_ntz"),
        "datfiminterrupcao": ("ended_at", "timestamp_ntz"),
        "dscfatogeradorinterrupcao": ("cause", "string"),
        "numniveltensao": ("voltage", "bigint"),
        "numunidadeconsumidora": ("affected", "bigint"),
        "numconsumidorconjunto": ("active", "bigint"),
        "numano": ("file_year", "bigint"),
        "nomagenteregulado": ("utility_name", "string"),
        "sigagente": ("utility_code", "string"),
        "numcpfcnpj": ("utility_id", "bigint"),
    },
)

NEW = Layout(
    name="new",
    markers=("anocompetencia", "codinterrupcao"),
    columns={
        "datgeracaoconjuntodados": ("published_on", "date"),
        "numcnpjdistribuidora": ("utility_id", "bigint"),
        "sigagente": ("utility_code", "string"),
        "nomagente": ("utility_name", "string"),
        "anocompetencia": ("declared_year", "bigint"),
        "mescompetencia": ("declared_month", "bigint"),
        "codconjunidadeconsumidora": ("unit_id", "bigint"),
        "dscconjuntounidadeconsumidora": ("unit_name", "string"),
        "codmunicipioibge": ("municipality", "bigint"),
        "codsubestacao": ("substation", "string"),
        "codalimentador": ("feeder", "string"),
        "codevento": ("event_code", "string"),
        "codocorrencia": ("occurrence_code", "string"),
        "codinterrupcao": ("outage_code", "string"),
        "datiniciointerrupcao": ("started_at", "timestamp_ntz"),
        "datfiminterrupcao": ("ended_at", "timestamp_ntz"),
        "qtdconsumidoresafetados": ("affected", "bigint"),
        "qtdconsumidoresativos": ("active", "bigint"),
        "dscfatogeradororigem": ("cause_origin", "string"),
        "dscfatogeradortipo": ("outage_type", "string"),
        "dscfatogeradorcausa": ("cause_group", "string"),
        "dscfatogeradordetalhe": ("cause_detail", "string"),
        "dscmotivoexpurgo": ("exclusion_reason", "string"),
        "numniveltensao": ("voltage", "bigint"),
        "dscelementorede": ("device", "string"),
        "dsclocalizacao": ("locality", "string"),
    },
)

# The four levels of the new layout's cause hierarchy, from most general to most specific.
CAUSE_LEVELS = ("cause_origin", "outage_type", "cause_group", "cause_detail")


def recognize_layout(columns: Sequence[str]) -> Layout:
    """Detect the layout from column names, ignoring case. Prefer the new layout if both match."""
    lowercase_columns = {column.lower() for column in columns}
    for layout in (NEW, LEGACY):
        if lowercase_columns.issuperset(layout.markers):
            return layout
    raise UnknownLayout(f"These columns fit no known layout: {', '.join(columns)}")
