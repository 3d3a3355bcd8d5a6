"""Test support ticket rules against hand-calculated cases."""

import numpy as np
import pandas as pd
from pytest import approx

from tallyframe.plans.support import kpis, queries, satisfaction
from tallyframe.plans.support.sql import CLEAN_TICKETS
from tallyframe.plans.support.tickets import clean_tickets
from tests.helpers import index_by_key, read_rows, sql_to_pandas, table, values
from tests.rows import ticket
from tests.statistics import fit_least_squares


def make_cleaned_tickets_df(spark, rows):
    return clean_tickets(table(spark, "support_tickets", rows))


def test_rows_are_validated_before_deduplication(spark):
    handle_times = ["0", "121", "n/a", "120", "5"]
    rows = [
        ticket(ticket_id="T", handle_time_min=handle_time)
        for handle_time in handle_times
    ]
    assert values(
        make_cleaned_tickets_df(spark, rows), "handle_time_min", "handle_band"
    ) == [(120, ">60 min")]


def test_no_sla_breach_when_target_is_met_or_null(spark):
    rows = [ticket(sla_target_min=10), ticket(sla_target_min=None, reopened=None)]
    tickets = make_cleaned_tickets_df(spark, rows).orderBy("row_id")
    assert values(tickets, "sla_breach", "fcr_flag", "handle_band") == [
        (0, 1, "<10 min"),
        (0, 0, "<10 min"),
    ]


def test_agent_flags_use_breach_rate_rounded_half_to_even(spark):
    breach_counts = {"at threshold": (601, 2000), "at alert": (7, 20), "above": (1, 2)}
    rows = [
        ticket(agent=agent, handle_time_min="20" if n < breached else "5")
        for agent, (breached, total) in breach_counts.items()
        for n in range(total)
    ]
    assert values(
        kpis.agent_sla_breach(make_cleaned_tickets_df(spark, rows)).drop("tickets")
    ) == [
        ("above", 50, True, True),
        ("at alert", 35, True, False),
        ("at threshold", 30, False, False),
    ]


def test_mean_csat_equal_to_target_is_not_flagged(spark):
    rows = [ticket(csat_score="3.4") for _ in range(10)]
    assert values(satisfaction.csat_by_issue(make_cleaned_tickets_df(spark, rows))) == [
        ("Billing", 3.4, 10, False)
    ]


def test_low_csat_streak_ends_when_month_is_missing_or_meets_threshold(spark):
    scores = {
        "2023-12": "2",
        "2024-01": "1",
        "2024-03": "2",
        "2024-04": "3",
        "2024-05": "2",
    }
    rows = [
        ticket(created_date=f"{month}-09", csat_score=s) for month, s in scores.items()
    ]
    streaks = satisfaction.low_csat_streaks(make_cleaned_tickets_df(spark, rows))
    assert values(streaks) == [("Billing", "2023-12", "2024-01", 2, 2, 1.5)]


def test_csat_factor_model_matches_numpy(spark, data_dir):
    expected = {}
    for issue, rows in sql_to_pandas(CLEAN_TICKETS, data_dir).groupby("issue_type"):
        if len(rows) >= 30:
            features = [
                np.ones(len(rows)),
                rows.handle_time_min,
                rows.fcr_flag,
                rows.sla_breach,
            ]
            expected[issue] = approx(
                [len(rows), *fit_least_squares(features, rows.csat_score)]
            )
    model = queries.csat_factor_model(spark, data_dir)
    assert index_by_key(model, *model.columns) == expected


def test_review_sample_has_500_unmodified_rows(spark, data_dir):
    sample = queries.ticket_review_sample(spark, data_dir)
    export = pd.DataFrame(read_rows(data_dir, "support_tickets"))[sample.columns]
    sampled_rows = set(values(sample))
    assert len(sampled_rows) == 500
    assert sampled_rows <= set(export.itertuples(index=False))
