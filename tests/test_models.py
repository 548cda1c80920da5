"""Evaluate model predictions on held-out data and approximate queries against exact results."""

from datetime import date, timedelta

import numpy as np
import pytest

from shiftledger.functions.sql import with_columns
from shiftledger.models.demand import forecast_demand
from shiftledger.models.duration import predict_duration
from shiftledger.models.linear import LinearModel, fit
from shiftledger.models.missed_shift import predict_missed_shift
from shiftledger.models.punch_habits import detect_unusual_days
from shiftledger.models.suspension import predict_suspension
from shiftledger.queries import procedures as procedure_queries
from shiftledger.queries import sql, staging
from shiftledger.sources.tables import read_table
from tests.support.frames import make_input_df, run_sql, collect_sorted

CUTOFF = date(2024, 2, 19)


@pytest.fixture(scope="module")
def data_dir(tables_root):
    return f"{tables_root}/sf0.1"


@pytest.fixture(scope="module")
def procedures(spark, data_dir):
    return read_table(spark, data_dir, "hospital_procedures")


def compute_auc(labeled_scores):
    positive_scores, negative_scores = (
        np.array([score for label, score in labeled_scores if label is target_label])
        for target_label in (True, False)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def replace_from_date(df, date_column, start_date, **replacements):
    """Replace the given columns with SQL expressions in rows dated on or after `start_date`."""
    date_condition = f"{date_column} >= DATE '{start_date}'"
    return with_columns(
        df,
        **{
            name: f"if({date_condition}, {expr}, {name})"
            for name, expr in replacements.items()
        },
    )


def test_suspension_model_meets_auc_threshold_without_leakage(procedures):
    predictions = collect_sorted(predict_suspension(procedures, CUTOFF))
    assert compute_auc([row[2:] for row in predictions]) >= 0.75
    assert all(0 < row[3] < 1 for row in predictions)
    perturbed_df = replace_from_date(
        procedures, "procedure_date", CUTOFF, status="'Suspenso'"
    ).repartition(5)
    assert [
        row[3] for row in collect_sorted(predict_suspension(perturbed_df, CUTOFF))
    ] == [row[3] for row in predictions]


def test_duration_model_beats_constant_baseline_without_leakage(procedures):
    predictions = collect_sorted(predict_duration(procedures, CUTOFF))
    actual, predicted = np.array(
        [row[2:] for row in predictions if row[2] is not None]
    ).T
    assert (
        np.abs(actual - predicted).mean()
        <= 0.3 * np.abs(actual - np.median(actual)).mean()
    )
    perturbed_df = replace_from_date(
        procedures, "procedure_date", CUTOFF, end_time="start_time"
    )
    assert [
        row[3] for row in collect_sorted(predict_duration(perturbed_df, CUTOFF))
    ] == [row[3] for row in predictions]


def test_missed_shift_model_meets_auc_threshold_without_same_day_leakage(
    spark, data_dir
):
    presence_df = read_table(spark, data_dir, "daily_presence")
    perturb_date = date(2024, 3, 1)
    predictions = collect_sorted(predict_missed_shift(presence_df, CUTOFF))
    assert compute_auc([row[3:] for row in predictions]) >= 0.7
    perturbed_df = replace_from_date(
        presence_df,
        "work_date",
        perturb_date,
        status="if(status = 'presente', 'falta', status)",
    )
    perturbed_predictions = collect_sorted(predict_missed_shift(perturbed_df, CUTOFF))
    assert [row[4] for row in perturbed_predictions if row[1] <= perturb_date] == [
        row[4] for row in predictions if row[1] <= perturb_date
    ]


def test_forecast_beats_seasonal_naive_baseline_without_leakage(procedures):
    monday = date(2024, 3, 4)
    forecast = collect_sorted(forecast_demand(procedures, monday))
    counts_df = procedures.groupBy(
        "company_id", "hospital_name", "procedure_date"
    ).count()
    daily_counts = {row[:3]: row[3] for row in collect_sorted(counts_df)}
    last_week_counts = np.array(
        [
            daily_counts.get((*row[:2], row[2] - timedelta(days=7)), 0)
            for row in forecast
        ]
    )
    actual, predicted = np.array([row[3:] for row in forecast]).T
    assert np.linalg.norm(actual - predicted) <= 0.9 * np.linalg.norm(
        actual - last_week_counts
    )
    history_only_forecast_df = forecast_demand(
        procedures.filter(f"procedure_date < DATE '{monday}'"), monday
    )
    assert [row[4] for row in collect_sorted(history_only_forecast_df)] == list(
        predicted
    )


def test_models_generalize_to_holdout_dataset(spark, tables_root):
    holdout_dir = f"{tables_root}/sf0.01"
    procedures_df, presence_df = (
        read_table(spark, holdout_dir, name)
        for name in ("hospital_procedures", "daily_presence")
    )
    assert (
        compute_auc(
            [
                row[2:]
                for row in collect_sorted(predict_suspension(procedures_df, CUTOFF))
            ]
        )
        >= 0.68
    )
    assert (
        compute_auc(
            [
                row[3:]
                for row in collect_sorted(predict_missed_shift(presence_df, CUTOFF))
            ]
        )
        >= 0.65
    )
    actual, predicted = np.array(
        collect_sorted(
            predict_duration(procedures_df, CUTOFF).dropna(),
            "actual_min",
            "predicted_min",
        )
    ).T
    assert (
        np.abs(actual - predicted).mean() <= 0.4 * np.abs(actual - actual.mean()).mean()
    )
    counts_df = procedures_df.groupBy(
        "company_id", "hospital_name", "procedure_date"
    ).count()
    daily_counts = {row[:3]: row[3] for row in collect_sorted(counts_df)}
    forecast = collect_sorted(forecast_demand(procedures_df, date(2024, 3, 4)))
    last_week_counts = [
        daily_counts.get((*row[:2], row[2] - timedelta(days=7)), 0) for row in forecast
    ]
    actual, predicted = np.array([row[3:] for row in forecast]).T
    assert np.linalg.norm(actual - predicted) <= 0.95 * np.linalg.norm(
        actual - last_week_counts
    )


def test_forecast_uses_counts_from_twenty_weeks_ago(spark):
    def run_forecast(days_ago):
        hospital = {"company_id": "north", "hospital_name": "A"}
        bookings = [
            {**hospital, "procedure_date": CUTOFF - timedelta(n)} for n in days_ago
        ]
        return collect_sorted(
            forecast_demand(
                make_input_df(spark, "hospital_procedures", bookings), CUTOFF
            ),
            "n_forecast",
        )

    baseline_days_ago = [n for n in range(1, 200) if n % 7 < 3 or n % 5 == 0]
    assert run_forecast(baseline_days_ago) != run_forecast([*baseline_days_ago, 140])


def test_fit_succeeds_with_only_three_rows(spark):
    train_df = spark.createDataFrame([(0, 0), (1, 0), (2, 1)], "x INT, y INT")
    assert (
        fit(train_df, ["x"], "y", "binomial", fallback=LinearModel(0.0, {})).weights[
            "x"
        ]
        > 0
    )


def test_models_handle_cold_start(spark):
    booking = {
        "company_id": "north",
        "external_id": "1",
        "procedure_date": CUTOFF,
        "hospital_name": "A",
    }
    bookings_df = make_input_df(spark, "hospital_procedures", [booking])
    shift = {
        "technician_id": "ana",
        "company_id": "north",
        "work_date": CUTOFF,
        "shift": "dia",
        "status": "falta",
    }
    shifts_df = make_input_df(spark, "daily_presence", [shift])
    assert collect_sorted(predict_suspension(bookings_df, CUTOFF), "risk") == [(0.5,)]
    assert collect_sorted(predict_duration(bookings_df, CUTOFF), "predicted_min") == [
        (240,)
    ]
    assert collect_sorted(predict_missed_shift(shifts_df, CUTOFF), "risk") == [
        (pytest.approx(0.05, abs=0.001),)
    ]
    assert collect_sorted(
        forecast_demand(bookings_df, CUTOFF + timedelta(days=7)), "n_forecast"
    ) == [(0,)] * 6 + [(1,)]


def test_only_injected_anomalies_are_flagged(spark):
    base_row = {
        "technician_id": "ana",
        "company_id": "north",
        "shift": "noite",
        "status": "presente",
        "saida": "08:00",
    }
    rows = [
        {
            **base_row,
            "work_date": date(2024, 3, n),
            "entrada": ["23:55", "00:05"][n % 2],
        }
        for n in range(1, 21)
    ]
    rows[2] |= {"entrada": "11:00", "shift": "dia"}
    rows[4] |= {"extra_min": 300}
    rows[6] |= {"saida": "03:00"}
    rows[8] |= {"entrada": None, "saida": "late"}
    new_technician_rows = [{**row, "technician_id": "bia"} for row in rows[:3]]
    anomalies_df = detect_unusual_days(
        make_input_df(spark, "daily_presence", rows + new_technician_rows)
    )
    ranking = collect_sorted(anomalies_df, "review_rank", "day(work_date)", "reason")
    assert ranking == [(1, 3, "entry"), (2, 7, "exit"), (3, 5, "overtime")]


def test_approx_distinct_records_are_within_tolerance(spark, data_dir):
    exact_sql = """SELECT company_id, count(DISTINCT company_id || raw_data) AS n
        FROM staged_records GROUP BY ROLLUP (company_id)"""
    expected = {
        row["company_id"]: row["n"] for row in run_sql(exact_sql, data_dir).to_pylist()
    }
    estimated = dict(
        collect_sorted(
            staging.approx_staging_redundancy(spark, data_dir),
            "company_id",
            "n_distinct",
        )
    )
    assert estimated == pytest.approx(expected, rel=0.03)


def test_approx_active_patients_are_within_tolerance(spark, data_dir):
    count_exprs = ", ".join(
        f"""count(DISTINCT nullif(patient_name, '')) OVER (
            PARTITION BY company_id ORDER BY procedure_date RANGE INTERVAL {window_days - 1} DAYS PRECEDING) AS last_{window_days}"""
        for window_days in (7, 30)
    )
    exact_sql = f"""SELECT DISTINCT company_id, procedure_date, {count_exprs}
        FROM hospital_procedures WHERE procedure_date IS NOT NULL"""
    expected = sorted(
        tuple(row.values()) for row in run_sql(exact_sql, data_dir).to_pylist()
    )
    estimated = collect_sorted(
        procedure_queries.approx_active_patients(spark, data_dir).drop("n_procedures")
    )
    assert [row[:2] for row in estimated] == [row[:2] for row in expected]
    np.testing.assert_allclose(
        [row[2:] for row in estimated], [row[2:] for row in expected], rtol=0.03
    )


def test_approx_wait_percentiles_are_within_rank_tolerance(spark, data_dir):
    exact_sql = sql.resolve_dependencies("""-- uses: procedure_timings
        SELECT company_id, classification, list(wait_min ORDER BY wait_min) AS waits
        FROM hospital_procedures JOIN procedure_timings USING (company_id, external_id)
        WHERE wait_min >= 0
        GROUP BY ALL""")
    waits_by_group = {
        (row["company_id"], row["classification"]): row["waits"]
        for row in run_sql(exact_sql, data_dir).to_pylist()
    }
    for company_id, classification, n, *estimates in collect_sorted(
        procedure_queries.approx_wait_percentiles(spark, data_dir)
    ):
        waits = waits_by_group.pop((company_id, classification))
        assert n == len(waits)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert any(
                wait == estimate and abs(rank - quantile * n) <= 1 + n / 1000
                for rank, wait in enumerate(waits, 1)
            )
    assert not waits_by_group
