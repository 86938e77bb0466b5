"""Compare risk scores, risk factors and the backtest with an exact logistic regression fit on DuckDB features."""

import numpy as np
import pandas as pd
import pytest

from eventlearn.plans import risk
from eventlearn.plans.inputs_sql import CLINICAL_CTES, WITH_FEATURES
from tests.brute_force import fit_logistic
from tests.helpers import read_arrow_table, assert_rows_equal, run_sql, write_tables


def compute_expected_scores(
    data_dir, query_date: str
) -> tuple[pd.DataFrame, pd.Series]:
    """Return the living patients' features with their contributions, and those patients' risk scores."""
    training_pdf = run_sql(data_dir, f"{WITH_FEATURES} FROM scaled").to_pandas()
    scoring_pdf = run_sql(
        data_dir,
        f"""{WITH_FEATURES}
        SELECT patient_id, feature_id, event_id, kind, sum(amount) AS raw_value,
               coalesce(sum(amount) / nullif(max(max_value), 0), 0) AS feature_value
        FROM usable ANTI JOIN deaths USING (patient_id) JOIN event_feature_map ON idx = feature_id
        LEFT JOIN (SELECT DISTINCT feature_id, max_value FROM scaled) USING (feature_id)
        WHERE DATE '{query_date}' - event_date BETWEEN 0 AND 2000 GROUP BY ALL""",
    ).to_pandas()
    x = training_pdf.pivot(
        index="patient_id", columns=["feature_id", "kind"], values="feature_value"
    ).fillna(0)
    intercept, *weights = fit_logistic(
        x.to_numpy(), training_pdf.groupby("patient_id")["label"].max().to_numpy()
    )
    scoring_pdf = scoring_pdf.join(
        pd.Series(weights, x.columns, name="weight"), on=["feature_id", "kind"]
    ).fillna(0)
    scoring_pdf["contribution"] = scoring_pdf["weight"] * scoring_pdf["feature_value"]
    return scoring_pdf, 1 / (
        1 + np.exp(-intercept - scoring_pdf.groupby("patient_id")["contribution"].sum())
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
def test_living_patient_risk_scores_match_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, risk_scores = compute_expected_scores(data_dir, "2023-12-31")
    assert_rows_equal(
        risk.score_living_patients(spark, data_dir),
        risk_scores.items(),
        tolerance=0.005,
    )


def test_risk_factors_are_the_largest_positive_contributions(spark, awkward_dir):
    scoring_pdf, _ = compute_expected_scores(awkward_dir, "2023-12-31")
    positive_pdf = scoring_pdf[scoring_pdf["contribution"] > 0].sort_values(
        "contribution", ascending=False
    )
    positive_pdf["factor_rank"] = positive_pdf.groupby("patient_id").cumcount() + 1
    result = risk.risk_factors(spark, awkward_dir, per_patient=1)
    assert (positive_pdf["factor_rank"] > 1).any()
    assert_rows_equal(
        result,
        positive_pdf[positive_pdf["factor_rank"] == 1][result.columns].itertuples(
            index=False
        ),
        tolerance=0.005,
    )


def test_backtest_matches_run_on_snapshot_as_of_query_date(
    spark, awkward_dir, tmp_path
):
    # Synthetic mortality events: one on the last day of the gap, and one on the day after.
    later_deaths_sql = (
        "SELECT * FROM (VALUES (7, '2023-01-31', 1), (8, '2023-02-01', 1))"
    )
    tables = {
        name: read_arrow_table(awkward_dir, name)
        for name in ("clinical_events", "event_feature_map")
    }
    mortality_events = run_sql(
        awkward_dir, f"FROM mortality_events UNION ALL {later_deaths_sql}"
    )
    current_dir = write_tables(
        tmp_path / "today", mortality_events=mortality_events, **tables
    )

    def query_current_tables(sql):
        return run_sql(current_dir, f"WITH {CLINICAL_CTES} SELECT {sql}")

    snapshot_dir = write_tables(
        tmp_path / "then",
        event_feature_map=tables["event_feature_map"],
        clinical_events=query_current_tables(
            "* REPLACE (event_date::TEXT AS event_date) FROM log WHERE event_date <= '2023-01-01'"
        ),
        mortality_events=query_current_tables(
            "patient_id, death_date::TEXT AS death_date FROM deaths WHERE death_date > '2023-01-01' IS NOT TRUE"
        ),
    )
    _, risk_scores = compute_expected_scores(snapshot_dir, "2023-01-01")
    deceased_ids = query_current_tables(
        "patient_id FROM deaths WHERE death_date BETWEEN '2023-01-02' AND '2023-01-31'"
    )[0].to_pylist()
    bands = risk_scores.groupby(risk_scores >= 0.5)
    assert 7 in risk_scores.index and 7 in deceased_ids and 8 not in deceased_ids
    expected = [
        (int(is_high_risk), len(band), band.index.isin(deceased_ids).sum(), band.mean())
        for is_high_risk, band in bands
    ]
    assert_rows_equal(
        risk.risk_backtest(spark, current_dir, bands=2), expected, tolerance=0.005
    )
