"""Tests for model quality on holdout data and for the absence of temporal data leakage."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from deskline.calls.callers_sql import CALLER_PROFILES
from deskline.calls.centre import CallCentre
from deskline.calls.reports_sql import CLEAN_RECORDS, IVR_CALLS, local_time
from deskline.models import abandonment, slow_close, ticket_class
from deskline.plans import predictions
from deskline.tickets.desk import Desk
from deskline.tickets.report_sql import TICKETS_WITH_CLASS
from tests.building import T, make_agent, inbound_call, menu_call, make_ticket
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    run_sql,
    table_to_tuples,
)

JANUARY_DATE = datetime(2024, 1, 10)
CATEGORIES = [
    {"id": 1, "completename": "Otros"},
    {"id": 2, "completename": "Mesa tecnológica"},
]


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


@pytest.fixture(params=["sample_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_ticket_class_model_accuracy_on_holdout(spark, data_dir):
    result = predictions.ticket_class_model(spark, data_dir)
    holdout_filter = (
        "opendate IS NULL OR opendate >= '2024-03-01' OR categoria = 'SIN DEFINICION'"
    )
    sql = f"SELECT id, categoria FROM ({TICKETS_WITH_CLASS}) WHERE {holdout_filter}"
    assert_matches_sql(result.drop("predicted"), sql, data_dir)
    rows = result.toPandas()
    classified = rows[rows.categoria != "SIN DEFINICION"]
    assert set(rows.predicted) == set(classified.categoria)
    assert (classified.predicted == classified.categoria).mean() >= 0.75


def test_slow_close_model_auc_on_holdout(spark, data_dir):
    result = predictions.ticket_slow_close_model(spark, data_dir)
    sql = f"""
        SELECT id, if(opendate < '2024-03-23', coalesce(closedate > opendate + INTERVAL 3 DAYS, true), NULL)
                   AS is_slow
        FROM ({TICKETS_WITH_CLASS}) WHERE opendate >= '2024-03-01'
    """
    assert_matches_sql(result.drop("risk"), sql, data_dir)
    rows = result.toPandas()
    labelled = rows.dropna(subset="is_slow")
    assert (
        rows.risk.between(0, 1).all()
        and compute_roc_auc(labelled.is_slow, labelled.risk) >= 0.7
    )


def test_abandonment_model_auc_on_holdout(spark, data_dir):
    result = predictions.call_abandonment_model(spark, data_dir)
    sql = f"""
        SELECT callingpartynumber, destdevicename, {local_time("orig")} AS offered_at, bool_and(conn = 0) AS missed
        FROM ({CLEAN_RECORDS}) SEMI JOIN agent_roster ON nombre_jabber = destdevicename
        WHERE length(callingpartynumber) >= 7 AND offered_at >= '2024-03-01'
        GROUP BY ALL
    """
    assert_matches_sql(result.drop("risk"), sql, data_dir)
    rows = result.toPandas()
    assert (
        rows.risk.between(0, 1).all() and compute_roc_auc(rows.missed, rows.risk) >= 0.7
    )


def test_forecast_outperforms_mean_baseline(spark, data_dir):
    sql = (
        f"SELECT date_trunc('hour', call_at), count(*) FROM ({IVR_CALLS}) GROUP BY ALL"
    )
    hourly_calls = pd.Series(dict(table_to_tuples(run_sql(sql, data_dir))))
    history = hourly_calls.reindex(
        pd.date_range("2023-11-27", "2024-03-10 23:00", freq="h"), fill_value=0
    )
    holdout = hourly_calls.reindex(
        pd.date_range("2024-03-11", periods=336, freq="h"), fill_value=0
    )
    hours, actual, forecast = zip(
        *collect_sorted_rows(predictions.call_volume_forecast(spark, data_dir)),
        strict=True,
    )
    assert (list(hours), list(actual)) == (list(holdout.index), list(holdout))
    max_mae_ratio = 0.5 if history.sum() >= 20_000 else 0.8
    assert (holdout - forecast).abs().mean() <= max_mae_ratio * (
        holdout - history.mean()
    ).abs().mean()


def test_caller_segments_have_low_within_cluster_variance(spark, data_dir):
    result = predictions.caller_segments(spark, data_dir)
    assert_matches_sql(result.drop("segment"), CALLER_PROFILES, data_dir)
    rows = result.toPandas()
    features = pd.concat(
        [np.log(rows.calls), rows.abandoned_share, np.log1p(rows.mean_talk_seconds)],
        axis=1,
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(rows.segment).transform("mean")
    assert set(rows.segment) == set(range(5))
    assert (residuals**2).sum().sum() <= 0.25 * (features**2).sum().sum()


def test_identical_caller_profiles_share_one_segment(spark, tables, empty_dir):
    calls = [inbound_call(callingpartynumber=f"0555000{n}") for n in range(3)]
    segments = predictions.caller_segments(
        spark, tables(call_records=calls, agent_roster=[make_agent()])
    )
    assert collect_sorted_rows(segments, "segment") == [(0,)] * 3
    assert predictions.caller_segments(spark, empty_dir).isEmpty()


def test_ticket_class_model_uses_full_text_without_label_leakage(
    spark, tables, tmp_path
):
    tickets = [
        make_ticket(
            1, opendate=JANUARY_DATE, itilcategories_id=1, name="boleta de pago"
        ),
        make_ticket(
            2, opendate=JANUARY_DATE, itilcategories_id=1, name=None, content=None
        ),
        make_ticket(
            3, opendate=JANUARY_DATE, itilcategories_id=2, name="pantalla rota"
        ),
        *[make_ticket(n, itilcategories_id=1, name="PANTALLA") for n in range(4, 9)],
        make_ticket(9, opendate=None, name=None, content="0 " * 50_000 + "pantalla"),
    ]
    data = tables(tickets=tickets, desk_categories=CATEGORIES)
    scored = collect_sorted_rows(
        predictions.ticket_class_model(spark, data, str(tmp_path))
    )
    assert [(n, predicted) for n, _, predicted in scored] == [
        (n, "TABLETAS") for n in range(4, 10)
    ]

    desk = Desk.open(spark, data)
    loaded_model = predictions.load_model(str(tmp_path), "ticket_class")
    assert (
        collect_sorted_rows(
            ticket_class.predict_ticket_class(
                desk.with_class(desk.tickets.where("id > 3")), loaded_model
            )
        )
        == scored
    )


def test_ticket_class_model_raises_without_training_data(spark, tables):
    with pytest.raises(ValueError, match="no classified tickets"):
        predictions.ticket_class_model(spark, tables(tickets=[make_ticket(1)]))


def test_slow_close_model_has_no_label_leakage_and_scores_match_after_reload(
    spark, tables, tmp_path
):
    march_date = datetime(2024, 3, 5)
    tickets = [
        make_ticket(
            n,
            opendate=JANUARY_DATE,
            priority=n % 2,
            closedate=JANUARY_DATE if n % 2 else None,
        )
        for n in range(40)
    ]
    tickets += [
        make_ticket(
            50,
            opendate=march_date,
            priority=0,
            closedate=march_date + timedelta(hours=72),
        ),
        make_ticket(51, opendate=march_date, priority=0, status=4),
        make_ticket(52, priority=1, requesttypes_id=777),
    ]
    data = tables(tickets=tickets)
    scored = collect_sorted_rows(
        predictions.ticket_slow_close_model(spark, data, str(tmp_path))
    )
    _, labels, risks = zip(*scored, strict=True)
    assert labels == (False, True, None) and risks[0] == risks[1] > 0.5 > risks[2]

    desk = Desk.open(spark, data)
    loaded_model = predictions.load_model(str(tmp_path), "slow_close")
    assert_rows_equal(
        collect_sorted_rows(
            slow_close.score(
                desk.tickets.where("id >= 50"), desk, loaded_model, date(2024, 3, 26)
            )
        ),
        scored,
    )


def test_abandonment_risk_defaults_to_half_without_training_data(
    spark, tables, tmp_path
):
    calls = [
        inbound_call(T, 0),
        inbound_call(T, T + 5),
        inbound_call(T + 9, 0),
        inbound_call(0, 0),
    ]
    data = tables(call_records=calls, agent_roster=[make_agent(), make_agent()])
    scored = predictions.call_abandonment_model(spark, data, str(tmp_path))
    assert collect_sorted_rows(scored, "missed", "risk") == [(False, 0.5), (True, 0.5)]

    loaded_model = predictions.load_model(str(tmp_path), "abandonment")
    assert collect_sorted_rows(
        abandonment.score(
            abandonment.build_call_offers(CallCentre.open(spark, data)), loaded_model
        )
    ) == collect_sorted_rows(scored)


def test_forecast_ignores_outliers_and_future_data(spark, tables):
    def make_monday_calls(week_offsets, calls_per_week):
        return [
            menu_call(*[T + week * 7 * 86400] * 3) for week in week_offsets
        ] * calls_per_week

    records = (
        make_monday_calls(range(-14, 1), 2)
        + make_monday_calls([-3], 40)
        + make_monday_calls([1, 2], 30)
    )
    rows = collect_sorted_rows(
        predictions.call_volume_forecast(spark, tables(call_records=records)).where(
            "forecast > 0"
        )
    )
    assert rows == [(datetime(2024, 3, day, 10), 30, 2.0) for day in (11, 18)]


def test_topics_propose_categories_and_rules_and_ignore_boilerplate(spark, tables):
    subjects = [(1, "la boleta de pago")] * 30 + [(2, "la pantalla táctil")] * 30
    subjects += [(0, "el horario de atención")] * 12 + [(0, "la PANTALLA táctil")] * 4
    tickets = [
        make_ticket(
            n,
            itilcategories_id=category,
            name=None,
            content=f"Buenas tardes, escribo por {subject}.",
        )
        for n, (category, subject) in enumerate(subjects)
    ]
    data = tables(tickets=tickets, desk_categories=CATEGORIES)
    assert (
        predictions.unclassified_ticket_topics(spark, data, min_tickets=5).count() == 1
    )
    topics = predictions.unclassified_ticket_topics(spark, data)
    assert collect_sorted_rows(
        topics, "theme", "n_tickets", "proposal", "suggested_class", "example_id"
    ) == [
        ("horario de atención", 12, "new_category", None, 60),
        ("pantalla táctil", 4, "new_rule", "TABLETAS", 72),
    ]
