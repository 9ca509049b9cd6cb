"""Tests for the enriched table and the three call reports, with hand-computed expected results."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from deskline.calls import legs
from deskline.calls.centre import CallCentre
from deskline.calls.layouts import INBOUND, IVR
from deskline.plans import call_reports
from deskline.settings import CALL_RULES
from deskline.sources.reports import QUARANTINE, ReportFolder
from tests.building import (
    T,
    make_agent,
    make_call_file,
    inbound_call,
    menu_call,
    make_outbound_call,
    write_tree,
)
from tests.comparing import collect_sorted_rows, read_written_rows

# Input epochs, then the expected date, time, ring duration (seconds, text), answer flag and talk duration (seconds, text).
TIMING_CASES = {
    "answered": (
        (T, T + 5, T + 130),
        ("04/03/2024", "10:00:05", 5, "00:00:05", "R", 125, "00:02:05"),
    ),
    "never connected": (
        (T, 0, T + 20),
        ("04/03/2024", "10:00:20", 20, "00:00:20", "A", 0, "00:00:00"),
    ),
    "zero length": (
        (T, T + 5, T + 5),
        ("04/03/2024", "10:00:05", 5, "00:00:05", "A", 0, "00:00:00"),
    ),
    "over midnight": (
        (T + 50390, T + 50405, T + 50465),
        ("05/03/2024", "00:00:05", 15, "00:00:15", "R", 60, "00:01:00"),
    ),
    "negative": (
        (T, T + 10, T + 5),
        ("04/03/2024", "10:00:10", 10, "00:00:10", "R", None, None),
    ),
    "over a day": (
        (T, T + 5, T + 90066),
        ("04/03/2024", "10:00:05", 5, "00:00:05", "R", 3661, "01:01:01"),
    ),
    "exactly a day": (
        (T, T + 5, T + 86405),
        ("04/03/2024", "10:00:05", 5, "00:00:05", "A", 0, "00:00:00"),
    ),
    "day 500": (
        (T, T, T + 43286399),
        ("04/03/2024", "10:00:00", 0, "00:00:00", "R", 86399, "23:59:59"),
    ),
    "day 501": (
        (T, T, T + 43286400),
        ("04/03/2024", "10:00:00", 0, "00:00:00", "R", None, None),
    ),
    "no origination": (
        (0, T + 5, T + 130),
        ("04/03/2024", "10:00:05", None, None, "R", 125, "00:02:05"),
    ),
    "no disconnect": (
        (T, T + 5, 0),
        ("04/03/2024", "10:00:05", 5, "00:00:05", "R", None, None),
    ),
    "both zero": (
        (T, 0, 0),
        ("31/12/1969", "19:00:00", None, None, "A", 0, "00:00:00"),
    ),
    "clock change": (
        (T + 491400,) * 3,
        ("10/03/2024", "02:30:00", 0, "00:00:00", "A", 0, "00:00:00"),
    ),
}


def test_times_durations_and_flags(spark, tables):
    records = [
        menu_call(*epochs, callingpartynumber=name)
        for name, (epochs, _) in TIMING_CASES.items()
    ]
    rows = collect_sorted_rows(
        call_reports.ivr_report(spark, tables(call_records=records))
    )
    assert {row[2]: row[:2] + row[3:8] for row in rows} == {
        name: expected for name, (_, expected) in TIMING_CASES.items()
    }
    assert {row[8] for row in rows} == {"IVR"}


def test_enrichment_handles_zero_epochs_and_negative_durations(spark, tables):
    data_dir = tables(call_records=[menu_call(0, T + 10, T + 5), menu_call(T, T, 0)])
    columns = [
        "datetimeorigination_date",
        "datetimeorigination_hour",
        "datetimedisconnect_hour",
    ]
    assert collect_sorted_rows(
        call_reports.cdr_enrich(spark, data_dir), *columns, "disconnect_connect_days"
    ) == [
        (date(1969, 12, 31), "19:00:00", "10:00:05", -1),
        (date(2024, 3, 4), "10:00:00", None, -19787),
    ]


def test_missing_origination_falls_back_to_disconnect_when_enabled(spark, tables):
    centre = CallCentre.open(
        spark, tables(call_records=[menu_call(0, T, T + 9), menu_call(T, T, T + 9)])
    )
    rules = replace(CALL_RULES, origination_fallback=True)
    assert collect_sorted_rows(
        legs.enrich(centre.legs, ["datetimeorigination_hour"], rules)
    ) == [("10:00:00",), ("10:00:09",)]


def test_ring_and_talk_times_sum_to_leg_duration(spark, awkward_dir):
    enriched_df = call_reports.cdr_enrich(spark, awkward_dir)
    assert enriched_df.filter(
        "dur_timbrado + disconnect_connect != datetimedisconnect - datetimeorigination"
    ).isEmpty()


def test_invalid_epochs_are_quarantined_with_their_columns(spark, tables, tmp_path):
    # The malformed epochs are synthetic test data.
    records = [
        menu_call(pkid="good", cdrrecordtype=None),
        menu_call("INTEGER", "INTEGER", "INTEGER", cdrrecordtype="INTEGER"),
        menu_call(None, T, "1.71E+09", pkid="two"),
        menu_call(T, "5\n", T, pkid="one", call_comment="whole"),
    ]
    assert (
        call_reports.cdr_enrich(
            spark, tables(call_records=records), str(tmp_path)
        ).count()
        == 1
    )
    quarantine_df = ReportFolder(spark, tmp_path / "enrichment").read(QUARANTINE)
    assert collect_sorted_rows(
        quarantine_df, "pkid", "call_comment", "bad_columns"
    ) == [
        ("one", "whole", ["datetimeconnect"]),
        ("two", None, ["datetimeorigination", "datetimedisconnect"]),
    ]


def test_strict_mode_raises_on_invalid_epoch_but_not_on_type_row(spark, tables):
    records = [
        menu_call(),
        menu_call("INTEGER", "INTEGER", "INTEGER", cdrrecordtype="INTEGER"),
    ]
    enriched_df = call_reports.cdr_enrich(
        spark, tables(call_records=records), strict=True
    )
    assert enriched_df.filter("datetimeconnect > 0").count() == 1
    with pytest.raises(SparkRuntimeException, match="bad epoch in datetimeconnect"):
        call_reports.cdr_enrich(
            spark, tables(call_records=[menu_call(T, None)]), strict=True
        ).count()


def test_column_file_selects_enriched_columns(spark, tables, tmp_path):
    data_dir = tables(call_records=[menu_call(huntpilotdn="9")])
    column_file = tmp_path / "columns.txt"
    column_file.write_text("Dur_timbrado_time\n\nhuntPilotDN\n")
    assert collect_sorted_rows(
        call_reports.cdr_enrich(spark, data_dir, column_file=str(column_file))
    ) == [("00:00:05", "9")]
    column_file.write_text("pkid\ndur_timbrado_weeks\n")
    with pytest.raises(ValueError, match="dur_timbrado_weeks"):
        call_reports.cdr_enrich(spark, data_dir, column_file=str(column_file))


def test_ivr_report_requires_exact_device_token_and_minimum_caller_number_length(
    spark, tables
):
    records = [
        menu_call(destdevicename=device)
        for device in ("CTI_PXEDU_1", "cti_p_edu", None)
    ]
    records += [
        menu_call(callingpartynumber=number) for number in ("0123456", "123456", None)
    ]
    assert collect_sorted_rows(
        call_reports.ivr_report(spark, tables(call_records=records)), "num_origen"
    ) == [("0123456",)]


def test_outbound_report_classifies_destinations(spark, tables):
    class_by_route = {
        "PTT_LOCAL PTT_CELL_HQ": "CEL",
        "PTT_LDN_HQ": "DDN",
        "PTT_LOCAL_2": "LOC",
        "PT": "NA",
        None: "CEL",
    }
    records = [
        make_outbound_call(
            finalcalledpartynumberpartition=route,
            finalcalledpartynumber=f"number {route}",
        )
        for route in class_by_route
    ]
    report_df = call_reports.outbound_report(
        spark, tables(call_records=records, agent_roster=[make_agent()])
    )
    assert dict(collect_sorted_rows(report_df, "numero", "global")) == {
        f"number {route}": label for route, label in class_by_route.items()
    }


def test_roster_join_fans_out_on_duplicate_devices_and_only_inbound_requires_extension(
    spark, tables
):
    roster = [
        make_agent(),
        make_agent(name="Beto"),
        make_agent("CSF2", None, "Cata"),
        make_agent(None, "30109", "Dani"),
    ]
    devices = ("CSF1", "CSF2", None)
    records = [inbound_call(destdevicename=device) for device in devices]
    records += [make_outbound_call(origdevicename=device) for device in devices] + [
        make_outbound_call(T, 0, T + 9)
    ]
    data_dir = tables(call_records=records, agent_roster=roster)
    assert collect_sorted_rows(
        call_reports.inbound_report(spark, data_dir), "nombre_empleado"
    ) == [("Ana",), ("Beto",)]
    assert collect_sorted_rows(
        call_reports.outbound_report(spark, data_dir), "anexo"
    ) == [(None,), ("30101",), ("30101",)]


def test_inbound_report_requires_both_called_numbers_in_allow_list(spark, tables):
    records = [
        inbound_call(originalcalledpartynumber="39999"),
        inbound_call(finalcalledpartynumber="39999"),
        inbound_call(),
        inbound_call(T, 0, T + 9),
    ]
    centre = CallCentre.open(
        spark, tables(call_records=records, agent_roster=[make_agent()])
    )
    labelled_centre = replace(
        centre, rules=replace(CALL_RULES, keep_switchboard_label=True)
    )
    columns = ("Tipo Resp Llamada", "Desv de/Desv a")
    assert collect_sorted_rows(centre.report(INBOUND), *columns) == [
        ("A", ""),
        ("R", "R"),
    ]
    assert collect_sorted_rows(labelled_centre.report(INBOUND), *columns) == [
        ("A", ""),
        ("R", "CENTRAL P_EDU"),
    ]


@pytest.mark.parametrize(
    ("job", "layout", "call"),
    [
        (call_reports.ivr_report, IVR, menu_call),
        (call_reports.inbound_report, INBOUND, inbound_call),
    ],
)
def test_written_reports_are_sorted_by_time_and_overwrite_previous_output(
    spark, tables, tmp_path, job, layout, call
):
    job(
        spark,
        tables(call_records=[call()] * 5, agent_roster=[make_agent()]),
        str(tmp_path),
    )
    records = [call(*[T + day_offset * 86400] * 3) for day_offset in (28, -5, 0, -70)]
    job(spark, tables(call_records=records, agent_roster=[make_agent()]), str(tmp_path))
    dates = [
        row[0]
        for row in read_written_rows(
            tmp_path / layout.title, *dict(layout.columns).values()
        )
    ]
    assert dates == ["25/12/2023", "28/02/2024", "04/03/2024", "01/04/2024"]


def test_mapping_file_overrides_columns_and_labels(spark, tables, tmp_path):
    mapping_csv = "source,label\ndateTimeOrigination_date,Día.inicio\ncallingPartyNumber,Quién\nTelf_DIED,Canal\n"
    mapping_dir = write_tree(tmp_path / "mappings", {"ivr.csv": mapping_csv})
    report_df = call_reports.ivr_report(
        spark, tables(call_records=[menu_call()]), str(tmp_path), mapping_dir
    )
    assert report_df.columns == ["dia_inicio", "quien", "canal"]
    assert read_written_rows(tmp_path / "IVR", "Día.inicio", "Quién", "Canal") == [
        ("04/03/2024", "05550001", "IVR")
    ]


def test_bundle_reads_one_year_of_files_and_roster_csv(spark, tmp_path):
    current_year_csv = make_call_file(
        menu_call(), inbound_call(T, 0, T + 9), make_outbound_call(), menu_call("#####")
    )
    files_dir = write_tree(
        tmp_path / "files",
        {"2024/03/04/a": current_year_csv, "2023/12/31/b": make_call_file(menu_call())},
    )
    write_tree(
        tmp_path,
        {"roster.csv": "NOMBRE DE AGENTE,Anexo,NOMBRE JABBER\nAna,30101.0,CSF1\n"},
    )
    for _ in range(2):
        bundle_df = call_reports.write_bundle(
            spark, files_dir, str(tmp_path / "roster.csv"), str(tmp_path / "out")
        )
    assert collect_sorted_rows(bundle_df) == [
        ("IVR", "04/03/2024", "10:00:05", None, None, "05550001", "R", 60, "00:00:05"),
        (
            "LLAM ENTRANTES",
            "04/03/2024",
            "10:00:09",
            "30101",
            "Ana",
            "05550001",
            "A",
            0,
            "00:00:09",
        ),
        (
            "LLAM SALIENTES",
            "04/03/2024",
            "10:00:05",
            "30101",
            "Ana",
            "05550001",
            "R",
            60,
            "00:00:05",
        ),
    ]
    assert (
        ReportFolder(spark, tmp_path / "out/call_bundle").receipt(QUARANTINE).n_rows
        == 1
    )
