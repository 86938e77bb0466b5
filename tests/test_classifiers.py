"""Check linear models against exact reference solutions, and all four classifiers on held-out accuracy."""

import statistics
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import Observation
from pyspark.sql import functions as F

from eventlearn.operators import metrics
from eventlearn.plans import models
from eventlearn.plans.extraction_sql import BUILD_FEATURES
from eventlearn.plans.models_sql import SVMLIGHT_READ, SVMLIGHT_REJECTS
from eventlearn.sources.svmlight import FeatureLayout
from tests import brute_force
from tests.brute_force import fit_logistic, balanced_accuracy, predict_proba
from tests.helpers import (
    read_arrow_table,
    assert_rows_equal,
    override_limits,
    read_records,
    run_sql,
    to_tuples,
    write_tables,
)

MODELS = {"logistic", "svm", "tree", "gbt"}


def load(data_dir, dataset):
    rows = run_sql(
        data_dir, f"FROM ({SVMLIGHT_READ}) WHERE dataset = '{dataset}' ORDER BY line_id"
    ).to_pylist()
    return np.array([row["line_id"] for row in rows]), *brute_force.to_dense(rows)


@pytest.fixture(scope="module")
def train(medium_dir):
    return load(medium_dir, "train")


@pytest.fixture(scope="module")
def validate(medium_dir):
    return load(medium_dir, "validate")


@pytest.fixture(scope="module")
def exact_weights(train):
    return fit_logistic(*train[1:])


@pytest.fixture(scope="module")
def trained(spark, medium_dir):
    """Yield result futures keyed by job. These slow jobs run concurrently, as training on small tables is mostly idle."""
    # Once a session has used an Observation, a model that references the session cannot be serialized for tasks.
    spark.range(1).observe(Observation(), F.count("*")).collect()
    jobs = [
        models.classify_logistic,
        models.classify_svm,
        models.classify_tree,
        models.classify_gbt,
    ]
    jobs += [models.cross_validate_classifiers, models.predict_unlabelled]
    with ThreadPoolExecutor() as pool:
        yield {
            job: pool.submit(lambda job: job(spark, medium_dir).toArrow(), job)
            for job in jobs
        }


def test_parses_sparse_vectors_and_quarantines_malformed_lines(
    spark, awkward_dir, tmp_path
):
    models.svmlight_read(spark, awkward_dir, str(tmp_path))
    for row in spark.read.parquet(f"{tmp_path}/examples").collect():
        assert isinstance(row.features, SparseVector) and row.features.size == 3190
        assert (row.features.indices.tolist(), row.features.values.tolist()) == (
            row.positions,
            row.feature_values,
        )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/quarantine").drop("line_text"),
        run_sql(awkward_dir, SVMLIGHT_REJECTS),
    )


def test_zero_based_ids(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        svmlight_train=[(1, "1 0:1.0 2:0.5"), (2, "1 3:1")],
        svmlight_validate=[],
    )
    assert_rows_equal(
        models.svmlight_read(spark, data_dir, layout=FeatureLayout(3, 0)),
        [("train", 1, 1, [0, 2], [1.0, 0.5])],
    )
    assert_rows_equal(
        models.svmlight_read(spark, data_dir, layout=FeatureLayout(3, 1)),
        [("train", 2, 1, [2], [1.0])],
    )


def test_logistic_predictions_match_reference(trained, validate, exact_weights):
    line_ids, x, y = validate
    result = np.array(sorted(to_tuples(trained[models.classify_logistic].result())))
    assert (result[:, 0] == line_ids).all() and (result[:, 1] == y).all()
    assert (result[:, 2] != (predict_proba(exact_weights, x) > 0.5)).mean() <= 0.005


def test_logistic_weights_minimize_the_objective(
    spark, medium_dir, train, exact_weights
):
    _, x, y = train
    feature_ids, codes, weights = zip(
        *sorted(to_tuples(models.logistic_coefficients(spark, medium_dir)))
    )
    feature_names = {
        entry["idx"]: entry["event_id"]
        for entry in read_records(medium_dir, "event_feature_map")
    }
    assert feature_ids == tuple(range(3191)) and codes == tuple(
        map(feature_names.get, feature_ids)
    )
    assert not np.array(weights[1:])[~x.any(axis=0)].any()
    min_loss = brute_force.logistic_objective(exact_weights, x, y)
    assert brute_force.logistic_objective(np.array(weights), x, y) <= 1.0001 * min_loss


@pytest.mark.parametrize(
    ("job", "score", "cutoff"),
    [
        (models.classify_svm, "margin", 0),
        (models.classify_tree, "prediction", 0),
        (models.classify_gbt, "probability", 0.5),
    ],
)
def test_held_out_accuracy(trained, validate, job, score, cutoff):
    result = trained[job].result().sort_by("line_id").to_pydict()
    assert result["line_id"] == validate[0].tolist()
    assert result["prediction"] == [int(value > cutoff) for value in result[score]]
    assert balanced_accuracy(result["label"], result["prediction"]) >= 0.72


def test_svm_margins_match_reference(trained, train, validate):
    weights = brute_force.fit_squared_hinge(*train[1:])
    margins = (
        trained[models.classify_svm].result().sort_by("line_id")["margin"].to_numpy()
    )
    errors = np.abs(margins - weights[0] - validate[1] @ weights[1:])
    assert np.quantile(errors, 0.99) < 0.03


def test_all_models_meet_auc_threshold_in_cross_validation(trained):
    mean_aucs = (
        trained[models.cross_validate_classifiers]
        .result()
        .group_by("model")
        .aggregate([("auc", "mean")])
    )
    assert (
        set(mean_aucs["model"].to_pylist()) == MODELS
        and min(mean_aucs["auc_mean"].to_pylist()) >= 0.72
    )


def test_all_models_meet_auc_threshold_when_compared_on_text_files(
    spark, medium_dir, validate, tmp_path
):
    for name in ("train", "validate"):
        (tmp_path / name).write_text(
            "\n".join(
                read_arrow_table(medium_dir, f"svmlight_{name}")[
                    "line_text"
                ].to_pylist()
            )
        )
    rows = models.compare_classifiers(
        spark, f"{tmp_path}/train", f"{tmp_path}/validate"
    ).collect()
    assert {row.model for row in rows} == MODELS and all(
        row.n == len(validate[0]) and row.auc >= 0.72 for row in rows
    )


def test_reloaded_models_retain_accuracy(trained, validate, exact_weights):
    line_ids, x, y = validate
    rows = (
        trained[models.predict_unlabelled]
        .result()
        .to_pandas()
        .set_index(["model", "line_id"])
        .sort_index()
    )
    for model in MODELS:
        assert (
            rows.loc[model].prediction
            == (rows.loc[model].score > (0 if model == "svm" else 0.5))
        ).all()
        assert balanced_accuracy(y, rows.loc[model].prediction[line_ids]) >= 0.72
    assert (
        np.quantile(
            abs(rows.loc["logistic"].score[line_ids] - predict_proba(exact_weights, x)),
            0.99,
        )
        < 0.02
    )


def test_scoring_accepts_unlabelled_lines_and_a_single_stored_model(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(models, "ESTIMATORS", ["svm", "tree"])
    lines = [
        "1:1",
        " 0 1:1 # wrong label",
        "1 1:1",
        "2:1",
        "0",
        "",
        "# note",
        "2 1:1",
        "2:1 1:1",
    ]
    train = list(enumerate(["1 1:1", "0 2:1", "0"] * 9))
    data_dir = write_tables(
        tmp_path / "in", svmlight_train=train, svmlight_validate=list(enumerate(lines))
    )
    predictions_df = models.predict_unlabelled(
        spark, data_dir, f"{tmp_path}/out", FeatureLayout(2)
    )
    assert_rows_equal(
        predictions_df.drop("score"),
        [
            (model, line_id, int(line_id < 3))
            for model in ("svm", "tree")
            for line_id in range(5)
        ],
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert_rows_equal(
        rejected_df, [(7, "2 1:1", "bad_label"), (8, "2:1 1:1", "id_order")]
    )
    paths = f"{tmp_path}/out/models/svm", f"{data_dir}/svmlight_validate.parquet"
    assert_rows_equal(
        models.score_with_stored_model(spark, *paths, layout=FeatureLayout(2)),
        predictions_df.where("model = 'svm'"),
    )


def test_code_in_two_event_classes_is_exported_as_two_features(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(models, "ESTIMATORS", ["logistic"])
    data_dir = write_tables(
        tmp_path / "in",
        clinical_events=[
            (1, "DRUGLAB1", None, "2020-1-1", 4.0),
            (2, "LAB2", None, "2020-1-1", 1.0),
        ],
        mortality_events=[(1, "2020-3-1", 1)],
        event_feature_map=[(1, "DRUGLAB1"), (2, "LAB2")],
        svmlight_validate=[(1, "1 1:1"), (2, "0 2:1"), (3, "1 3191:1")],
    )
    (report,) = models.mortality_model_job(spark, data_dir, f"{tmp_path}/out").collect()
    assert (report.n_train, report.n_validate, report.auc) == (2, 2, 1.0)
    assert_rows_equal(
        spark.read.text(f"{tmp_path}/out/train"),
        [("1 1:1.000000 3191:0.250000 ",), ("0 2:1.000000 ",)],
    )


def test_tuning_matches_reference(spark, medium_dir, train, validate):
    line_ids, x, y = train

    def compute_auc(weights, x_test, y_test):
        return balanced_accuracy(y_test, predict_proba(weights, x_test) > 0.5)

    rows = sorted(models.tune_logistic(spark, medium_dir).collect())
    assert [row.c_exponent for row in rows] == [-2, -1, 0, 1]
    best = max(rows, key=lambda row: row.cv_auc)
    for row in rows:
        c = 10.0**row.c_exponent
        fold_masks = [line_ids % 3 == fold for fold in range(3)]
        expected_cv_auc = statistics.fmean(
            compute_auc(fit_logistic(x[~mask], y[~mask], c), x[mask], y[mask])
            for mask in fold_masks
        )
        assert (row.n_train, row.is_best, row.cv_auc) == (
            len(y),
            row is best,
            pytest.approx(expected_cv_auc, abs=0.005),
        )
        expected_validate_auc = (
            pytest.approx(compute_auc(fit_logistic(x, y, c), *validate[1:]), abs=0.005)
            if row is best
            else None
        )
        assert row.validate_auc == expected_validate_auc


def test_cross_validation_scores_each_example_once_without_leakage(spark, tmp_path):
    # Feature 1 indicates label 1 in two folds and label 0 in the third, so without leakage that fold is fully misclassified.
    lines = [
        (i, f"{i % 2} {1 if (i % 2 == 1) != (i % 3 == 2) else 2}:1")
        for i in range(-30, 30)
    ]
    data_dir = write_tables(tmp_path, svmlight_train=[*lines, (99, "not a line")])
    rows = models.cross_validate_classifiers(
        spark, data_dir, layout=FeatureLayout(2)
    ).collect()
    assert sorted((row.model, row.fold) for row in rows) == sorted(
        (m, fold) for m in MODELS for fold in range(3)
    )
    assert all(
        (row.n, row.positives, row.tp + row.fp + row.fn + row.tn) == (20, 10, 20)
        for row in rows
    )
    assert all(row.auc == 0 for row in rows if row.fold == 2)


def test_mortality_model_job_end_to_end(spark, medium_dir, validate, tmp_path):
    rows = models.mortality_model_job(spark, medium_dir, str(tmp_path)).collect()
    n_patients = len(run_sql(medium_dir, BUILD_FEATURES))
    assert {row.model for row in rows} == MODELS
    assert all(
        (row.n_train, row.n_validate) == (n_patients, len(validate[0]))
        and row.auc >= 0.65
        for row in rows
    )
    assert (
        spark.read.format("libsvm").load(f"{tmp_path}/train", numFeatures=3190).count()
        == n_patients
    )


def test_comparison_reruns_standalone_and_keeps_patients_with_two_class_codes(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(models, "ESTIMATORS", ["tree"])
    initial_rows = models.mortality_model_job(
        spark, awkward_dir, f"{tmp_path}/out"
    ).collect()
    assert initial_rows[0].n_train == len(run_sql(awkward_dir, BUILD_FEATURES))
    validation_only_dir = write_tables(
        tmp_path / "in",
        svmlight_validate=read_arrow_table(awkward_dir, "svmlight_validate"),
    )
    assert (
        models.mortality_model_job(
            spark, validation_only_dir, train_path=f"{tmp_path}/out/train"
        ).collect()
        == initial_rows
    )


def test_comparison_from_text_files(spark, tmp_path):
    (tmp_path / "train").write_text(
        "1 1:1 3:0.5 \n0 2:1 3:0.5 \n" * 10 + "\n# note\n1 3:1 1:1\n"
    )
    (tmp_path / "validate").write_text("1 1:1\n1 1:0.9\n1 2:1\n0 2:1\n0 9:1\n")
    paths = [str(tmp_path / name) for name in ("train", "validate", "quarantine")]
    expected = [
        (model, 4, 3, 2, 0, 1, 1, 0.75, 5 / 6, 1.0, 2 / 3, 0.8) for model in MODELS
    ]
    assert_rows_equal(
        models.compare_classifiers(spark, *paths, layout=FeatureLayout(3)), expected
    )
    rejected_df = spark.read.parquet(f"{paths[2]}/train", f"{paths[2]}/validate").drop(
        "file_name"
    )
    assert_rows_equal(
        rejected_df, [("1 3:1 1:1", "id_order"), ("0 9:1", "id_out_of_range")]
    )


def test_roc_curve_counts_rows_at_or_above_each_threshold(spark):
    rows = [("both", i % 3 % 2, (i * 7 % 40) / 40) for i in range(200)] + [
        ("one class", 1, 0.5)
    ] * 2
    expected = []
    for model, threshold in {(model, score) for model, _, score in rows}:
        tp, fp = (
            sum(r[:2] == (model, label) and r[2] >= threshold for r in rows)
            for label in (1, 0)
        )
        positives, negatives = (
            sum(r[:2] == (model, label) for r in rows) for label in (1, 0)
        )
        expected.append(
            (
                model,
                threshold,
                tp,
                fp,
                fp / negatives if negatives else None,
                tp / positives,
            )
        )
    with override_limits(spark, rows_per_task=20):
        roc_df = metrics.roc_curve(
            spark.createDataFrame(rows, "model string, label int, score double"),
            ["model"],
        )
    assert_rows_equal(roc_df, expected)


def test_logistic_roc_auc_matches_reference(spark, awkward_dir):
    _, x, y = load(awkward_dir, "validate")
    scores = predict_proba(fit_logistic(*load(awkward_dir, "train")[1:]), x)
    expected_auc = (1 + np.sign(scores[y == 1][:, None] - scores[y == 0])).mean() / 2
    fpr, tpr = zip(
        (0, 0),
        *sorted(
            to_tuples(
                models.logistic_roc_curve(spark, awkward_dir).select("fpr", "tpr")
            )
        ),
    )
    assert np.trapezoid(tpr, fpr) == pytest.approx(expected_auc, abs=0.005)
