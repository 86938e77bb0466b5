"""Select and save the best mortality classifier for the clinical cohort, and score living patients with it."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.functions import codes
from eventlearn.functions.vectors import sparse_vector
from eventlearn.operators import classifiers, cohort, features
from eventlearn.operators.classifiers import ESTIMATORS, Trial
from eventlearn.operators.cohort import Horizon
from eventlearn.operators.dictionary import Dictionary
from eventlearn.plans import inputs
from eventlearn.sources import svmlight
from eventlearn.sources.folders import JobOutput, Scratch, scratch_scope
from eventlearn.sources.svmlight import FeatureLayout

QUERY_DATE = datetime.date(2023, 12, 31)


def _widen_layout(dictionary: Dictionary, layout: FeatureLayout) -> FeatureLayout:
    """Widen the layout to fit the count features of codes that are both summed and counted."""
    count_offset = F.when(codes.has_both_kinds("event_id"), layout.width).otherwise(0)
    (max_feature_id,) = dictionary.entries.agg(
        F.max(F.col("feature_id") + count_offset)
    ).first()
    return FeatureLayout(
        max(layout.width, (max_feature_id or 0) + 1 - layout.first_id), layout.first_id
    )


def _build_scaled_vectors(
    raw_features: DataFrame,
    keys: Sequence[str],
    maxima: DataFrame,
    layout: FeatureLayout,
) -> DataFrame:
    """Build scaled sparse vectors whose feature indices match SVMLight data with the same layout."""
    dictionary = _dictionary_from_maxima(maxima)
    feature_arrays = features.collect_feature_arrays(
        dictionary.with_own_ids(
            features.scale(raw_features, dictionary, maxima), layout.width
        ),
        keys,
    )
    indices = F.transform(
        "feature_ids", lambda feature_id: feature_id - layout.first_id
    )
    vector = sparse_vector(
        _widen_layout(dictionary, layout).width, indices, F.col("feature_values")
    )
    return feature_arrays.select(*keys, vector.alias("features"))


def _dictionary_from_maxima(maxima: DataFrame) -> Dictionary:
    return Dictionary(maxima.withColumnRenamed("feature_id", "idx"))


@scratch_scope()
def score_with_deployed(
    spark: SparkSession,
    data_dir: str,
    deployed_dir: str,
    out_dir: str | None = None,
    overwrite: bool = False,
    query_date: datetime.date = QUERY_DATE,
) -> DataFrame:
    """Score living patients as of the query date with a deployed classifier, without retraining, and write ``predictions``.

    Uses the dictionary, maxima and observation window saved with the model. Patients without features are omitted.
    """
    model_metadata = spark.read.parquet(f"{deployed_dir}/winner").first()
    maxima = spark.read.parquet(f"{deployed_dir}/maxima")
    horizon = Horizon(model_metadata.gap_days, model_metadata.window_days)
    layout = FeatureLayout(model_metadata.width, model_metadata.first_id)
    raw_features = features.features_at(
        inputs.events(spark, data_dir),
        _dictionary_from_maxima(maxima),
        [query_date],
        horizon,
    )
    living_patient_features = raw_features.join(
        cohort.get_deceased_patients(inputs.notices(spark, data_dir)),
        "patient_id",
        "left_anti",
    )
    metadata_cols = {
        "model": F.lit(model_metadata.model),
        "auc": F.lit(model_metadata.auc).cast("double"),
    }
    vectors = _build_scaled_vectors(
        living_patient_features, ["patient_id"], maxima, layout
    ).withColumns(metadata_cols)
    predictions = classifiers.predict_with_stored(f"{deployed_dir}/model", vectors)
    return JobOutput(spark, out_dir, overwrite).save("predictions", predictions)


@scratch_scope()
def deploy_best_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    query_date: datetime.date = QUERY_DATE,
    horizon: Horizon = Horizon(),
    layout: FeatureLayout = FeatureLayout(),
) -> DataFrame:
    """Train the four classifiers on the cohort, save the one with the highest validation AUC, and score living patients.

    Ties are broken alphabetically by model name. The new output directory holds all four models' ``metrics``, plus
    the ``winner``, its ``model`` and the training ``maxima``, which ``score_with_deployed`` uses to score other dates.
    """
    out = JobOutput(spark, out_dir)
    scratch = Scratch(spark)
    events, notices, dictionary = inputs.read_clinical_tables(spark, data_dir)
    dictionary.require_one_to_one()
    raw_features = scratch.save(
        features.training_features(events, notices, dictionary, horizon)
    )
    maxima = out.save(
        "maxima",
        dictionary.entries.join(
            features.maxima(raw_features), "feature_id", "left"
        ).fillna(0),
    )
    train = scratch.save(
        _build_scaled_vectors(raw_features, ["patient_id", "label"], maxima, layout)
    )
    fitted_models = classifiers.fit_trials(
        train, [Trial(model_name) for model_name in ESTIMATORS]
    )

    validation_lines = svmlight.parse_lines(
        inputs.read_svmlight_lines(spark, data_dir, "validate"), layout
    )
    validation_metrics = classifiers.validate(
        fitted_models,
        inputs.materialize_examples(
            validation_lines, _widen_layout(dictionary, layout)
        ),
    )
    best_metrics = (
        out.save("metrics", validation_metrics.drop("c", "fold"))
        .orderBy(F.desc("auc"), "model")
        .limit(1)
    )
    config_cols = {
        name: F.lit(value) for name, value in (vars(horizon) | vars(layout)).items()
    }
    classifiers.save(
        fitted_models[Trial(best_metrics.first().model)][0], out.path("model")
    )
    out.save("winner", best_metrics.select("model", "auc").withColumns(config_cols))
    return score_with_deployed(
        spark, data_dir, out.root, out.root, query_date=query_date
    )
