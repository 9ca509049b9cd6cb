"""Tests for the ticket report, its history, the export and the mirror, with hand-computed expected results."""

import csv
from dataclasses import replace

import pytest

from deskline.functions.tickets import status_label
from deskline.settings import TICKET_RULES
from deskline.tickets.desk import Desk
from tests.building import make_ticket
from tests.comparing import collect_sorted_rows

CLASS_BY_CATEGORY = {
    "Portal PerúEduca > Acceso": "PerúEduca",
    "Cuentas Workspace > Clave": "CUENTAS GOOGLE WORKSPACE",
    "Otros trámites": "OTROS",
    "Tabletas > Consulta tecnológica > Batería": "TABLETAS",
    "Tabletas > Consulta pedagógica": "APRENDO EN CASA",
    "PerúEduca > Consulta tecnológica": "PerúEduca",
    "Consulta tecnológica": "TABLETAS",
    "General > Varios > Consulta pedagógica": "SIN DEFINICION",
    None: "SIN DEFINICION",
    "Tabletas > Consulta pedagogica": "APRENDO EN CASA",
}


def collect_ticket_ids(df) -> list[int]:
    return [ticket_id for (ticket_id,) in collect_sorted_rows(df, "id")]


def test_classifies_tickets_by_category_with_and_without_accent_folding(spark, tables):
    data_dir = tables(
        tickets=[
            make_ticket(n, itilcategories_id=n) for n in range(len(CLASS_BY_CATEGORY))
        ],
        desk_categories=[
            {"id": n, "completename": path} for n, path in enumerate(CLASS_BY_CATEGORY)
        ],
    )
    desk = Desk.open(spark, data_dir)
    accent_sensitive_desk = replace(
        desk, rules=replace(TICKET_RULES, fold_accents=False)
    )
    expected = list(enumerate(CLASS_BY_CATEGORY.values()))
    assert (
        collect_sorted_rows(desk.with_class(desk.tickets), "id", "categoria")
        == expected
    )
    assert collect_sorted_rows(
        accent_sensitive_desk.with_class(desk.tickets), "id", "categoria"
    ) == [*expected[:-1], (9, "SIN DEFINICION")]


def test_unknown_status_label_falls_back_to_code(spark):
    codes_df = spark.range(5, 8)
    assert collect_sorted_rows(
        codes_df.select(status_label(codes_df.id, TICKET_RULES))
    ) == [("7",), ("Cerrado",), ("Resuelto",)]
