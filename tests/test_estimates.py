"""Check that sketch-based estimates stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from deskline.calls.reports_sql import INBOUND_CALLS, IVR_CALLS
from deskline.plans import call_analyses
from deskline.session import overridden
from deskline.sources.schemas import RECORD_COLUMNS
from tests.comparing import collect_sorted_rows, run_sql, table_to_tuples

CALL_RECORDS_SQL = (
    "SELECT * FROM call_records WHERE cdrrecordtype IS DISTINCT FROM 'INTEGER'"
)


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_callers_are_estimated_from_stored_sketches(spark, data_dir, tmp_path):
    callers_by_period = defaultdict(list)
    for day, number in table_to_tuples(
        run_sql(
            f"SELECT call_at::DATE::TEXT, callingpartynumber FROM ({IVR_CALLS})",
            data_dir,
        )
    ):
        for period in [("day", day), ("month", day[:7]), ("all", "all")]:
            callers_by_period[period].append(number)
    result_df = call_analyses.approx_distinct_callers(spark, data_dir, str(tmp_path))
    assert all(str(tmp_path) in path for path in result_df.inputFiles())
    assert {row[:2]: row[2:] for row in collect_sorted_rows(result_df)} == {
        period: (len(callers), pytest.approx(len(set(callers)), rel=0.05, abs=2))
        for period, callers in callers_by_period.items()
    }


def test_quantile_rank_error_is_within_half_a_percentage_point(spark, data_dir):
    sql = f"""
        SELECT strftime(call_at, '%Y-%m'), measure, list(seconds ORDER BY seconds)
        FROM (UNPIVOT (SELECT call_at, ring, talk FROM ({INBOUND_CALLS}) WHERE flag = 'R')
              ON ring, talk INTO NAME measure VALUE seconds)
        GROUP BY ALL
    """
    values_by_group = {
        (month, measure): values
        for month, measure, values in table_to_tuples(run_sql(sql, data_dir))
    }
    rows = collect_sorted_rows(
        call_analyses.approx_call_time_quantiles(spark, data_dir)
    )
    assert [row[:3] for row in rows] == [
        (*group, pct) for group in sorted(values_by_group) for pct in (50, 90, 95, 99)
    ]
    for month, measure, pct, n_values, seconds in rows:
        values = values_by_group[month, measure]
        assert n_values == len(values) and seconds in values
        assert 100 * bisect_right(values, seconds) / n_values >= pct - 0.5
        assert 100 * bisect_left(values, seconds) / n_values <= pct + 0.5


@pytest.mark.parametrize("share", [0.001, 0.01])
def test_reports_all_heavy_hitters_and_excludes_infrequent_callers(
    spark, data_dir, share
):
    external_legs = run_sql(
        f"SELECT callingpartynumber FROM ({CALL_RECORDS_SQL}) WHERE length(callingpartynumber) >= 7",
        data_dir,
    )
    leg_counts = Counter(external_legs[0].to_pylist())
    total = external_legs.num_rows
    with overridden(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        rows = collect_sorted_rows(
            call_analyses.approx_heavy_callers(spark, data_dir, share)
        )
    assert {row[0] for row in rows} >= {
        number for number, count in leg_counts.items() if count >= share * total
    }
    for number, n_legs, n_total in rows:
        assert (
            n_total == total
            and abs(n_legs - leg_counts[number])
            <= share / 2 * total
            <= leg_counts[number]
        )


def test_column_profile_matches_exact_statistics_within_tolerance(spark, data_dir):
    records = run_sql(CALL_RECORDS_SQL, data_dir)
    expected = {}
    for column in RECORD_COLUMNS:
        distinct_values = records[column].drop_null().unique().to_pylist()
        distinct_count = (
            pytest.approx(len(distinct_values), rel=0.05, abs=2)
            if distinct_values
            else 0
        )
        expected[column] = (
            records[column].null_count,
            max(map(len, distinct_values), default=None),
            distinct_count,
        )
    profile = collect_sorted_rows(
        call_analyses.approx_cdr_column_profile(spark, data_dir)
    )
    assert {row[0]: row[1:] for row in profile} == expected
