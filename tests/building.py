"""Builders for small source tables. All names, phone numbers and addresses in the tests are synthetic."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from deskline.sources.schemas import TABLE_SCHEMAS

# Monday 2024-03-04 at 10:00:00 local time, as epoch seconds and as a naive datetime.
T = 1709564400
T_LOCAL = datetime(2024, 3, 4, 10)
YESTERDAY = datetime(2024, 3, 25, 9)


def to_local_datetime(epoch: int) -> datetime:
    return T_LOCAL + timedelta(seconds=epoch - T)


def write_table(path: Path, name: str, rows: Sequence[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name])), path
    )


def write_tables(data_dir: Path, **rows: Sequence[Mapping]) -> str:
    for name in TABLE_SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, rows.get(name, []))
    return str(data_dir)


def write_tree(root: Path, files: Mapping[str, str]) -> str:
    root.mkdir(parents=True, exist_ok=True)
    for path, text in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(text.encode())
    return str(root)


def make_call_file(*records: Mapping) -> str:
    """Serialize call records as CSV text, including only the columns present in the records."""
    columns = sorted(
        {column for record in records for column in record} - {"source_file"}
    )
    lines = [
        columns,
        *[[record.get(column) or "" for column in columns] for record in records],
    ]
    return "".join(",".join(line) + "\n" for line in lines)


def menu_call(origination=T, connect=T + 5, disconnect=T + 65, **fields) -> dict:
    """Build a raw record for an external call to the IVR menu."""
    epochs = {
        "datetimeorigination": origination,
        "datetimeconnect": connect,
        "datetimedisconnect": disconnect,
    }
    return {
        "source_file": "2024/03/04/cdr_a_01_1000_1",
        "cdrrecordtype": "1",
        "pkid": "leg",
        "globalcallid_clusterid": "a",
        "globalcallid_callmanagerid": "1",
        "globalcallid_callid": "100",
        "callingpartynumber": "05550001",
        "originalcalledpartynumber": "30990",
        "finalcalledpartynumber": "30101",
        "finalcalledpartynumberpartition": "PT_ANEXOS",
        "origdevicename": "TRUNK_01",
        "destdevicename": "CTI_P_EDU_01",
        **{
            name: None if epoch is None else str(epoch)
            for name, epoch in epochs.items()
        },
        **fields,
    }


def inbound_call(*epochs, **fields) -> dict:
    return menu_call(*epochs, **{"destdevicename": "CSF1", **fields})


def make_outbound_call(*epochs, **fields) -> dict:
    endpoints = {
        "origdevicename": "CSF1",
        "destdevicename": "TRUNK_01",
        "callingpartynumber": "30101",
        "finalcalledpartynumber": "05550001",
    }
    return menu_call(*epochs, **{**endpoints, **fields})


def make_agent(device="CSF1", extension="30101", name="Ana") -> dict:
    return {"nombre_jabber": device, "anexo": extension, "nombre_de_agente": name}


def make_ticket(ticket_id: int, **fields) -> dict:
    foreign_keys = [name for name in TABLE_SCHEMAS["tickets"].names if "_id" in name]
    return {
        "id": ticket_id,
        "name": "Sin acceso",
        "status": 1,
        "priority": 3,
        "is_deleted": 0,
        "opendate": YESTERDAY,
        **dict.fromkeys(foreign_keys, 0),
        **fields,
    }


def make_ticket_users(*links: tuple) -> list[dict]:
    """Build ``ticket_users`` rows from (ticket ID, user ID, actor type, email) tuples."""
    columns = ("tickets_id", "users_id", "actor_type", "alternative_email")
    return [
        {"id": row_id, **dict(zip(columns, link, strict=True))}
        for row_id, link in enumerate(links)
    ]


def make_user(user_id: int, firstname="Eva", realname="Ruiz", phone=None) -> dict:
    return {"id": user_id, "firstname": firstname, "realname": realname, "phone": phone}


def numbered(columns: str, *rows: tuple) -> list[dict]:
    """Build help desk table rows from space-separated column names and value tuples, with IDs starting at 1."""
    return [
        {"id": row_id, **dict(zip(columns.split(), row, strict=True))}
        for row_id, row in enumerate(rows, 1)
    ]
