"""Random edge-case tables with low cardinality, so ties, nulls, duplicates and boundary values are common.

All data is synthetic, and the malformed values are intentional.
"""

import csv
import io
import random
from datetime import datetime, timedelta

from deskline.sources.schemas import FILE_COLUMNS
from tests.building import T, make_agent, menu_call, make_ticket, make_user

_DEVICES = [
    "CSF1",
    "CSF1",
    "CSF2",
    "CSF3",
    "CSF4",
    "CSF9",
    "csf1",
    "CTI_P_EDU_1",
    "CTI_P_EDU_2",
    "CTI_PXEDU",
    None,
]
_EXTERNAL_NUMBERS = [
    "05550001",
    "05550001",
    "5550001",
    "+05550002",
    "anonymous",
    "123456",
    "ñññññ😀",
    " 12345 ",
    "",
    None,
]
_INTERNAL_NUMBERS = [
    "30101",
    "30101",
    "30102",
    "30990",
    "20001",
    "30890",
    "39999",
    "",
    None,
]
_MALFORMED_EPOCHS = [
    None,
    "",
    "#####",
    "1.71E+09",
    "-5",
    "+5",
    " 5",
    "5\n",
    "12345678901",
    "١٢٣",
    "INTEGER",
]
_EMAILS = [
    None,
    "",
    " ",
    "a@example.com",
    " A@Example.com ",
    "b@example.com",
    "ñ@example.com",
    "nobody",
]
_CATEGORIES = [
    "Portal PerúEduca > Duda tecnológica",
    "cuentas workspace>Clave",
    "Otros",
    "Tabletas > Consulta tecnologica > Batería",
    "  Materiales  >  guía PEDAGÓGICA ",
    "Mesa tecnológica",
    "General >  > Red tecnológica",
    "Tecnológica >",
    "",
    None,
]
_LOCATIONS = [
    "Norte > A > x",
    "Norte>A",
    " Norte >  > B ",
    "NORTE",
    "Norte > A > x",
    " > ",
    "",
    None,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        **_generate_call_tables(rng),
        **_generate_ticket_tables(rng),
        **_generate_dimension_tables(rng),
    }


def _generate_call_record(rng: random.Random) -> dict:
    pick = rng.choice
    # 02:30 local time on day 6 falls in the DST gap of the test session's time zone.
    start = (
        T
        + pick([0, 0, 0, 1, 6, 7, 14, -7]) * 86400
        + pick([0, 0, 1800, 3600, -27000, 50340])
        + pick([0, 0, 1, 60])
    )
    connect = start + pick([0, 0, 0, 20, 21, -5])
    end = connect + pick(
        [
            0,
            1,
            59,
            60,
            60,
            60,
            61,
            1800,
            -5,
            pick([86399, 86400, 90000, 43286399, 43286400]),
        ]
    )
    epochs = [
        pick([0, "000", pick(_MALFORMED_EPOCHS)]) if rng.random() < 0.08 else e
        for e in (start, connect, end)
    ]
    if rng.random() < 0.2:
        epochs[1] = 0
    directory = pick(
        [
            "2024/03/04",
            "2024/03/05/copia de respaldo",
            "2023/12/31",
            "2024/02/30",
            "otros",
        ]
    )
    file_name = pick(
        [
            f"cdr_a_{pick('12')}_1000_{pick([1, '02', 2, 5, 9, 65535, 65538, 10**17])}",
            "cdr_a_1_7.csv",
        ]
    )
    return menu_call(
        *epochs,
        source_file=f"{directory}/{file_name}",
        cdrrecordtype=pick(["1"] * 10 + [None, "INTEGER", "integer"]),
        pkid=pick([None, "", *map(str, range(60))]),
        globalcallid_callid=pick(["1", "01", "2", "3", None]),
        callingpartynumber=pick(_EXTERNAL_NUMBERS),
        originalcalledpartynumber=pick(_INTERNAL_NUMBERS),
        finalcalledpartynumber=pick(_INTERNAL_NUMBERS * 2 + _EXTERNAL_NUMBERS),
        lastredirectdn=pick(_INTERNAL_NUMBERS[2:]),
        finalcalledpartynumberpartition=pick(
            ["PTT_LOCAL_PTT_CELL_HQ", "PTT_LDN_HQ", "PTT_LOCAL_2", "ptt", None]
        ),
        origdevicename=pick(_DEVICES),
        destdevicename=pick(_DEVICES),
        call_comment=pick(
            [None, "", "NA", 'Aviso "en espera", opción 3', " a\\b ", '"', "#"]
        ),
    )


def _generate_call_file(rng: random.Random) -> str:
    columns = rng.choice(
        [
            FILE_COLUMNS,
            FILE_COLUMNS[:104],
            sorted(FILE_COLUMNS),
            [*FILE_COLUMNS, "siteTag"],
            FILE_COLUMNS[::2],
        ]
    )
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    writer = csv.writer(
        buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
    )
    writer.writerow(column.upper() for column in columns)
    for _ in range(rng.choice([0, 8, 20])):
        record = _generate_call_record(rng)
        record |= {"comment": record["call_comment"], "siteTag": "norte"}
        fields = [(record.get(column) or "").replace("\n", "?") for column in columns]
        writer.writerow(fields[: rng.choice([None] * 8 + [0, 50])])
    return rng.choice(["", "\N{BYTE ORDER MARK}"]) + buffer.getvalue()


def _generate_call_tables(rng: random.Random) -> dict[str, list[dict]]:
    records = [_generate_call_record(rng) for _ in range(1200)]
    directories = [
        "2024/03/04",
        "2024/03/04/copia de respaldo",
        "2023/12/31",
        "2024",
        "2024/a+b 100% [1]",
        "2024/k=v",
    ]
    paths = [
        f"{rng.choice(directories)}/cdr_{n}{rng.choice(['', '.csv', '.gz'])}"
        for n in range(24)
    ]
    files = {path: _generate_call_file(rng) for path in [*paths, "loose"]} | {
        "2024/03/06/empty": ""
    }
    roster = [
        make_agent(),
        make_agent(),
        make_agent("CSF2", "30102", "Beto"),
        make_agent("CSF2", "30101", None),
        make_agent("CSF3", None, "Cata"),
        make_agent("CSF4", None, "Dani"),
        make_agent("CSF4", "30104", "Dani"),
        make_agent("CSF5", "30105", "Eli"),
        make_agent("CTI_P_EDU_2", "30106", "Menú"),
        make_agent(None, "30101", "Fede"),
    ]
    return {
        "call_records": records + rng.sample(records, 100),
        "call_files": [
            {"file_path": path, "file_text": text} for path, text in files.items()
        ],
        "agent_roster": roster,
    }


def _generate_ticket_tables(rng: random.Random) -> dict[str, list[dict]]:
    pick = rng.choice

    def generate_timestamp() -> datetime | None:
        month_day = pick(
            [
                (1, 27),
                (2, 26),
                (3, 1),
                (3, 4),
                (3, 4),
                (3, 10),
                (3, 12),
                (3, 19),
                (3, 25),
                (3, 26),
            ]
        )
        offset = timedelta(
            hours=pick([0, 0, 2.5, 10, 11]), microseconds=pick([0, 0, 0, 1, -1])
        )
        return None if rng.random() < 0.05 else datetime(2024, *month_day) + offset

    def generate_ticket(ticket_id: int) -> dict:
        opened_at = generate_timestamp()
        duration = timedelta(
            hours=pick([0, 8, 24, 72, 500, -30]), microseconds=pick([0, 0, 1])
        )
        return make_ticket(
            ticket_id,
            name=pick(
                [
                    "Sin acceso",
                    " SIN \t acceso\n",
                    "sin accesó",
                    'a "b", \\c\r\nd 😀',
                    "NA",
                    " ",
                    "",
                    None,
                ]
            ),
            content=pick([None, "", "\\", '"', "línea\rotra\n", " # fin "]),
            status=pick([0, 1, 2, 3, 4, 5, 6, 6, 6, 7]),
            priority=pick([1, 3]),
            is_deleted=pick([0] * 10 + [1, 2]),
            opendate=opened_at,
            date_mod=generate_timestamp(),
            closedate=pick(
                [
                    None,
                    opened_at and opened_at + duration,
                    opened_at and opened_at + duration,
                    generate_timestamp(),
                ]
            ),
            entities_id=pick([0, 1, 9]),
            itilcategories_id=rng.randrange(len(_CATEGORIES) + 2),
            requesttypes_id=pick([0, 1, 3, 3, 4]),
            locations_id=rng.randrange(len(_LOCATIONS) + 2),
            users_id_recipient=rng.randrange(15),
            users_id_lastupdater=rng.randrange(15),
            olas_id_ttr=rng.randrange(4),
            slas_id_ttr=rng.randrange(4),
        )

    ticket_ids = [*range(1, 380), *[2**33 + n * 2**19 for n in range(20)]]

    def generate_child_rows(n_rows: int, **choices: list) -> list[dict]:
        choices["tickets_id"] = [*ticket_ids, 0, 999]
        return [
            {"id": n, **{column: pick(values) for column, values in choices.items()}}
            for n in range(n_rows)
        ]

    user_ids = [0, 0, 1, 1, 2, 3, 4, 99]
    timestamps = [generate_timestamp() for _ in range(60)]
    return {
        "tickets": [generate_ticket(ticket_id) for ticket_id in ticket_ids],
        "ticket_users": generate_child_rows(
            1200,
            users_id=user_ids,
            actor_type=[1, 1, 1, 2, 3, 4],
            alternative_email=_EMAILS,
        ),
        "ticket_tasks": generate_child_rows(
            700, users_id=user_ids, taskdate=timestamps, actiontime=[0, 60, 2**31 - 1]
        ),
        "ticket_items": generate_child_rows(
            200, itemtype=["Tablet", "tablet", None], items_id=list(range(12))
        ),
        "ticket_surveys": generate_child_rows(
            500, date_answered=timestamps, satisfaction=[None, -1, 0, 3, 4, 5, 6]
        ),
        "ticket_status_changes": generate_child_rows(
            4000, changed_at=timestamps, new_status=[0, 1, 2, 2, 2, 4, 5, 5, 6, 7]
        ),
    }


def _generate_dimension_tables(rng: random.Random) -> dict[str, list[dict]]:
    pick = rng.choice
    phones = [
        "0555-0001",
        "555 0001",
        "05550002",
        "0555 0001",
        "000000000",
        "000000000",
        "123456",
        "123456",
        None,
    ]
    names = ["Eva", " EVA ", "", None]
    lookups = [
        (0, "entity", "Raíz", None, None),
        (1, "entity", None, None, None),
        (1, "requesttype", None, None, None),
        (3, "requesttype", "Teléfono", None, None),
        (4, "requesttype", "teléfono", None, None),
        (1, "sla", "Rápido", 0, 8),
        (2, "sla", "Toma", 1, 1),
        (3, "sla", "Sin límite", 0, None),
        (1, "ola", "Interno", 0, 24),
        (2, "ola", "Sin tipo", None, 24),
    ]
    lookup_columns = ("id", "kind", "name", "level_type", "limit_hours")
    return {
        "desk_users": [
            make_user(n, pick(names), pick(names[:3]), phone)
            for n, phone in enumerate(phones, 1)
        ],
        "desk_categories": [
            {"id": n, "completename": path} for n, path in enumerate(_CATEGORIES, 1)
        ],
        "desk_locations": [
            {"id": n, "completename": path} for n, path in enumerate(_LOCATIONS, 1)
        ],
        "desk_lookups": [
            dict(zip(lookup_columns, row, strict=True)) for row in lookups
        ],
    }
