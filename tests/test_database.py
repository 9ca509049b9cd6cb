"""Tests for JDBC ticket extraction, using an in-memory Derby database embedded in the test JVM."""

from bisect import bisect_right
from collections import Counter
from datetime import datetime

import pytest
from deskline.sources.database import Database
from deskline.sources.tables import create_local_df, read_table

IDS = [-(2**63), *range(-5, 400), *range(2**40, 2**40 + 50), 2**63 - 1]
NAMES = [None, "", " padded ", "ñandú 😀"]
TICKET_SCHEMA = (
    "ID long, NAME string, STATUS int, OPENDATE timestamp_ntz, DATE_MOD timestamp_ntz, "
    "CLOSEDATE timestamp_ntz, IS_DELETED int"
)
OPENED_AT = datetime(2024, 3, 10, 2, 30, 0, 123456)
ROWS = [
    (key, NAMES[n % 4], n % 7 + 1, OPENED_AT, OPENED_AT, None, int(n % 11 == 3))
    for n, key in enumerate(IDS)
]


@pytest.fixture(scope="module")
def database(spark) -> Database:
    db = Database(
        "jdbc:derby:memory:desk;create=true",
        {"driver": "org.apache.derby.jdbc.EmbeddedDriver"},
    )
    for table, rows in {"tickets": ROWS, "no_tickets": []}.items():
        create_local_df(spark, rows, TICKET_SCHEMA).write.jdbc(
            db.url, table, properties=dict(db.properties)
        )
    return db


def test_key_boundaries_balance_partitions_for_sparse_ids(spark, database):
    boundaries = database.key_boundaries(spark, "tickets", "id", 4)
    partition_sizes = Counter(bisect_right(boundaries, key) for key in IDS)
    assert len(partition_sizes) == 4 and max(partition_sizes.values()) < 0.4 * len(IDS)


def test_filters_are_pushed_down_to_database(spark, database, capsys):
    database.read_table(spark, "tickets", readers=1).filter("is_deleted = 0").explain(
        "formatted"
    )
    assert "*EqualTo(IS_DELETED,0)" in capsys.readouterr().out


def test_settings_load_from_file_and_repr_hides_password(tmp_path):
    # The password is a dummy value.
    (tmp_path / "desk.json").write_text(
        '{"url": "jdbc:example", "password": "not-a-secret"}'
    )
    settings = Database.from_file(str(tmp_path / "desk.json"))
    assert settings.properties == {"password": "not-a-secret"} and "secret" not in repr(
        settings
    )
