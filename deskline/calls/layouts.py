"""Column layouts for the three call reports, and formatting of selected calls as report rows."""

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id

from deskline.calls.legs import enrich
from deskline.functions.calls import answer_flag, destination_class, diversion_label
from deskline.functions.clock import format_date
from deskline.operators.projection import ColumnMapping, apply_mapping
from deskline.settings import CALL_RULES, CallRules
from deskline.sources.column_files import read_column_mapping

_TIME_SORT_COLUMNS = (
    "call_second",
    "number",
    "ring_seconds",
    "talk_seconds",
    "anexo",
    "nombre_de_agente",
)


@dataclass(frozen=True)
class ReportLayout:
    """A report's call type (``kind``), output ``title``, sort setting and column mapping."""

    kind: str
    title: str
    in_time_order: bool
    columns: ColumnMapping

    @property
    def sources(self) -> list[str]:
        return list(dict.fromkeys(source for source, _ in self.columns))

    def unsorted(self) -> "ReportLayout":
        return replace(self, in_time_order=False)

    def by_source(self, report: DataFrame) -> DataFrame:
        """Rename a report's columns back to their source names, which stay stable when display labels change."""
        return apply_mapping(
            report, [(label, source) for source, label in dict(self.columns).items()]
        )


# The dashboard depends on these exact titles and column labels.
INBOUND = ReportLayout(
    kind="inbound",
    title="LLAM ENTRANTES",
    in_time_order=True,
    columns=(
        ("datetimeconnect_date", "Fecha"),
        ("datetimeconnect_hour", "Hora"),
        ("anexo", "Anexo"),
        ("nombre_de_agente", "Nombre Empleado"),
        ("callingpartynumber", "Numero"),
        ("disconnect_connect_time", "Duracion Real"),
        ("disconnect_connect_seconds", "Duracion Llamada"),
        ("global", "Global"),
        ("tipo_resp", "Tipo Resp Llamada"),
        ("dur_timbrado_time", "Tiempo Timbrado"),
        ("desv", "Desv de/Desv a"),
    ),
)
OUTBOUND = ReportLayout(
    kind="outbound",
    title="LLAM SALIENTES",
    in_time_order=False,
    columns=(
        ("datetimeconnect_date", "Fecha"),
        ("datetimeconnect_hour", "Hora"),
        ("anexo", "Anexo"),
        ("nombre_de_agente", "Nombre Empleado"),
        ("finalcalledpartynumber", "Numero"),
        ("dur_timbrado_time", "Tiempo Timbrado"),
        ("tipo_resp", "Tipo Resp Llamada"),
        ("disconnect_connect_time", "Duracion Real"),
        ("disconnect_connect_seconds", "Duracion Llamada"),
        ("global", "Global"),
    ),
)
IVR = ReportLayout(
    kind="ivr",
    title="IVR",
    in_time_order=True,
    columns=(
        ("datetimeconnect_date", "Fecha"),
        ("datetimeconnect_hour", "Hora"),
        ("callingpartynumber", "Num Origen"),
        ("dur_timbrado_seconds", "DurTimbrado_seg"),
        ("dur_timbrado_time", "DurTimbrado"),
        ("tipo_resp", "Tipo de Respuesta"),
        ("disconnect_connect_seconds", "DuracionLlamada_seg"),
        ("disconnect_connect_time", "DuracionLlamada"),
        ("telf_died", "Telf.DIED"),
    ),
)
STANDARD_LAYOUTS = (INBOUND, OUTBOUND, IVR)


def load_layout(
    spark: SparkSession, default_layout: ReportLayout, mapping_dir: str | None
) -> ReportLayout:
    """Return ``default_layout``, overriding its columns from ``<mapping_dir>/<kind>.csv`` if a directory is given."""
    if mapping_dir is None:
        return default_layout
    return replace(
        default_layout,
        columns=read_column_mapping(spark, f"{mapping_dir}/{default_layout.kind}.csv"),
    )


def load_layouts(spark: SparkSession, mapping_dir: str | None) -> list[ReportLayout]:
    return [load_layout(spark, layout, mapping_dir) for layout in STANDARD_LAYOUTS]


def get_source_columns(layouts: Iterable[ReportLayout]) -> list[str]:
    return [source for layout in layouts for source in layout.sources]


def in_time_order(calls: DataFrame) -> DataFrame:
    """Sort calls by time, breaking ties on the values shown in the reports.

    The input partition ID is the last sort key, so many identical calls can be spread across tasks to avoid skew.
    A global sort reads its input twice, first to sample it. Shuffling the few columns of the selected calls
    beforehand is cheaper than rescanning all records.
    """
    sort_keys = [name for name in _TIME_SORT_COLUMNS if name in calls.columns]
    shuffled = calls.withColumn("_split", spark_partition_id()).hint(
        "rebalance", "call_second", "_split"
    )
    return shuffled.orderBy(*sort_keys, "_split").drop("_split")


def with_labels(calls: DataFrame, rules: CallRules = CALL_RULES) -> DataFrame:
    """Add the answer flag, destination class, diversion label and IVR tag columns that layouts can reference."""
    answered = col("answered")
    return calls.withColumns(
        {
            "tipo_resp": answer_flag(answered),
            "global": destination_class(col("finalcalledpartynumberpartition"), rules),
            "desv": diversion_label(col("originalcalledpartynumber"), answered, rules),
            "telf_died": lit("IVR"),
        }
    )


def format_report(
    calls: DataFrame, layout: ReportLayout, rules: CallRules = CALL_RULES
) -> DataFrame:
    """Format calls as report rows. Any sort runs first, so the shuffle moves numbers rather than formatted strings."""
    if layout.in_time_order:
        calls = in_time_order(calls)
    enriched = enrich(with_labels(calls, rules), layout.sources, rules)
    formatted_dates = {
        name: format_date(col(name))
        for name, dtype in enriched.dtypes
        if dtype == "date"
    }
    return apply_mapping(enriched.withColumns(formatted_dates), layout.columns)
