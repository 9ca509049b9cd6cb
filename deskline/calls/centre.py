"""Call selection for the three reports. Their filters are independent, so a leg may appear in more than one."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from deskline.calls.agents import (
    get_allowed_extensions,
    filter_with_extension,
    filter_by_allowed_extensions,
    join_agents,
    with_roster_attributes,
)
from deskline.calls.layouts import ReportLayout, get_source_columns, format_report
from deskline.calls.legs import (
    EPOCHS,
    clean_records,
    split_records_and_quarantine,
    with_timing,
)
from deskline.functions.calls import is_menu_device, is_outside_number
from deskline.settings import CALL_RULES, CallRules
from deskline.sources.reports import QUARANTINE
from deskline.sources.roster import ROSTER_KEY_COLUMNS, read_roster
from deskline.sources.tables import read_table
from deskline.workspace import run_concurrently

REPORT_KINDS = ("ivr", "inbound", "outbound")

# Columns the reports need to filter, time, label and sort calls. A layout may display additional columns.
_FILTER_FIELDS = (
    "cdrrecordtype",
    *EPOCHS,
    "callingpartynumber",
    "originalcalledpartynumber",
    "finalcalledpartynumber",
    "finalcalledpartynumberpartition",
    "origdevicename",
    "destdevicename",
)
NEEDED_COLUMNS = {
    "call_records": ("source_file", *_FILTER_FIELDS),
    "agent_roster": ROSTER_KEY_COLUMNS,
}


@dataclass(frozen=True)
class CallCentre:
    """Raw call records and the agent roster, with the derived views used by reports and analytics.

    ``ivr``, ``inbound`` and ``outbound`` have one row per report row, with the columns of ``legs``
    plus the external party's ``number``. The records may come from a table, files or a stream.
    """

    records: DataFrame
    roster: DataFrame | None = None
    rules: CallRules = CALL_RULES

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, *, with_roster: bool = True
    ) -> "CallCentre":
        roster = read_roster(spark, data_dir) if with_roster else None
        return cls(read_table(spark, data_dir, "call_records"), roster)

    @cached_property
    def legs(self) -> DataFrame:
        """Cleaned call records with timing columns."""
        return with_timing(clean_records(self.records), self.rules)

    @cached_property
    def ivr(self) -> DataFrame:
        """External calls that reached the IVR menu."""
        return self._outside("callingpartynumber").filter(
            is_menu_device(col("destdevicename"), self.rules)
        )

    @cached_property
    def outbound(self) -> DataFrame:
        """Answered calls from agents to external numbers, joined to the roster."""
        calls = self._outside("finalcalledpartynumber").filter("answered")
        return join_agents(calls, self.roster, "origdevicename")

    @cached_property
    def inbound(self) -> DataFrame:
        """External calls offered to agents who have an extension, joined to the roster."""
        calls = join_agents(
            self._outside("callingpartynumber"),
            filter_with_extension(self.roster),
            "destdevicename",
        )
        return filter_by_allowed_extensions(
            calls, get_allowed_extensions(self.roster, self.rules)
        )

    @cached_property
    def report_counts(self) -> DataFrame:
        """Legs with their row count in each report: ``n_ivr``, ``n_inbound`` and ``n_outbound``.

        This lets cross-report analytics scan the records once instead of three times.
        """
        rows_per_leg = {
            "ivr": lit(1).cast("long"),
            "inbound": col("destdevicename_extensions"),
            "outbound": col("origdevicename_listings"),
        }
        counts = {
            f"n_{kind}": when(
                reduce(and_, filters.values()), rows_per_leg[kind]
            ).otherwise(0)
            for kind, filters in build_report_filters(self.rules).items()
        }
        return with_roster_attributes(self.legs, self.roster, self.rules).withColumns(
            counts
        )

    def report(self, layout: ReportLayout) -> DataFrame:
        """Return the formatted report for ``layout``, with display labels as column names."""
        return format_report(getattr(self, layout.kind), layout, self.rules)

    def _outside(self, number_col: str) -> DataFrame:
        party_number = col(number_col)
        return self.legs.filter(is_outside_number(party_number, self.rules)).withColumn(
            "number", party_number
        )


def build_reports_single_scan(
    raw_records: DataFrame, roster: DataFrame, layouts: Sequence[ReportLayout]
) -> dict[str, DataFrame]:
    """Build the reports and the quarantine, keyed by title, from one shared table pruned to the required columns."""
    records, quarantine = split_records_and_quarantine(
        raw_records, {*_FILTER_FIELDS, *get_source_columns(layouts)}
    )
    centre = CallCentre(records, roster)
    reports = run_concurrently(
        records.sparkSession, [partial(centre.report, layout) for layout in layouts]
    )
    return {layout.title: report for layout, report in zip(layouts, reports)} | {
        QUARANTINE: quarantine
    }


def build_report_filters(rules: CallRules) -> dict[str, dict[str, Column]]:
    """Return each report's ordered filter predicates, keyed by rejection reason, for legs with roster attributes."""
    is_external_caller = is_outside_number(col("callingpartynumber"), rules)
    return {
        "ivr": {
            "other_device": is_menu_device(col("destdevicename"), rules),
            "short_number": is_external_caller,
        },
        "inbound": {
            "other_device": isnotnull("destdevicename_listings"),
            "no_extension": col("destdevicename_extensions") > 0,
            "not_allowed": col("is_allowed"),
            "short_number": is_external_caller,
        },
        "outbound": {
            "other_device": isnotnull("origdevicename_listings"),
            "unanswered": col("answered"),
            "short_number": is_outside_number(col("finalcalledpartynumber"), rules),
        },
    }
