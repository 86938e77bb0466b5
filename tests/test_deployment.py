import datetime

import numpy as np

from eventlearn.plans import deployment, risk
from tests.helpers import read_arrow_table, assert_rows_equal, to_tuples, write_tables


def test_best_model_scores_correlate_with_logistic_risk_for_living_patients(
    spark, medium_dir, tmp_path
):
    rows = sorted(
        deployment.deploy_best_classifier(spark, medium_dir, str(tmp_path)).collect()
    )
    aucs = dict(
        to_tuples(spark.read.parquet(f"{tmp_path}/metrics").select("model", "auc"))
    )
    best_model = max(sorted(aucs), key=aucs.get)
    assert len(aucs) == 4 and {(row.model, row.auc) for row in rows} == {
        (best_model, aucs[best_model])
    }
    assert all(
        row.prediction == (row.score > (0 if best_model == "svm" else 0.5))
        for row in rows
    )
    patient_ids, risk_scores = zip(
        *sorted(to_tuples(risk.score_living_patients(spark, medium_dir)))
    )
    assert patient_ids == tuple(row.patient_id for row in rows)
    assert np.corrcoef(risk_scores, [row.score for row in rows])[0, 1] > 0.2


def test_standalone_scoring_on_new_date_distinguishes_count_and_sum_features(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(deployment, "ESTIMATORS", ["tree", "svm"])
    # Synthetic patients with equal value sums. The code occurs twice for deceased patients and once for the others.
    events = [
        (p, "DRUGLAB1", None, "2020-1-1", 2.0 / n)
        for p in range(20)
        for n in [1 + p % 2]
        for _ in range(n)
    ]
    data_dir = write_tables(
        tmp_path / "in",
        clinical_events=events,
        mortality_events=[
            (patient_id, "2020-3-1", 1) for patient_id in range(1, 20, 2)
        ],
        event_feature_map=[(1, "DRUGLAB1"), (2, "LAB2")],
        svmlight_validate=[(1, "1 1:1"), (2, "0 1:1")],
    )
    initial_scores_df = deployment.deploy_best_classifier(
        spark, data_dir, f"{tmp_path}/out"
    )
    assert_rows_equal(
        initial_scores_df.drop("score"),
        [(patient_id, "svm", 0.5, 0) for patient_id in range(0, 20, 2)],
    )

    new_events = [(50, "DRUGLAB1", None, "2030-1-1", 1.0)] * 2 + [
        (51, "DRUGLAB1", None, "2030-1-1", 2.0),
        events[0],
    ]
    mortality_events = read_arrow_table(data_dir, "mortality_events")
    new_dir = write_tables(
        tmp_path / "new", clinical_events=new_events, mortality_events=mortality_events
    )
    new_scores_df = deployment.score_with_deployed(
        spark, new_dir, f"{tmp_path}/out", query_date=datetime.date(2030, 6, 1)
    )
    assert_rows_equal(
        new_scores_df.select("patient_id", "prediction"), [(50, 1), (51, 0)]
    )
