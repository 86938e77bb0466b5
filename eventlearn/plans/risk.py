"""Score mortality risk as of a query date with a logistic model trained on the clinical cohort."""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlearn.operators import cohort, features
from eventlearn.operators.cohort import Horizon
from eventlearn.operators.risk import RiskModel
from eventlearn.plans import inputs


def _build_model_and_scoring_features(
    spark: SparkSession, data_dir: str, query_date: datetime.date, horizon: Horizon
) -> tuple[RiskModel, DataFrame]:
    """Return a model trained on the full cohort and the living patients' features as of the query date."""
    events, death_notices, dictionary = inputs.read_clinical_tables(spark, data_dir)
    model = RiskModel.fit(
        features.training_features(events, death_notices, dictionary, horizon),
        dictionary,
    )
    current_features = features.features_at(events, dictionary, [query_date], horizon)
    return model, current_features.join(
        cohort.get_deceased_patients(death_notices), "patient_id", "left_anti"
    )


def score_living_patients(
    spark: SparkSession,
    data_dir: str,
    query_date: datetime.date = datetime.date(2023, 12, 31),
    horizon: Horizon = Horizon(),
) -> DataFrame:
    """Train logistic regression on the clinical cohort and score each living patient's risk as of the query date.

    Scoring features are scaled by the training maxima. Patients with no features are omitted.
    """
    model, scoring_features = _build_model_and_scoring_features(
        spark, data_dir, query_date, horizon
    )
    return model.score(scoring_features)


def risk_factors(
    spark: SparkSession,
    data_dir: str,
    query_date: datetime.date = datetime.date(2023, 12, 31),
    per_patient: int = 3,
    horizon: Horizon = Horizon(),
) -> DataFrame:
    """Return the codes that increase each living patient's risk the most, so a clinician can review the score.

    ``contribution`` is the amount the feature adds to the log-odds. Only positive contributions are included.
    """
    model, scoring_features = _build_model_and_scoring_features(
        spark, data_dir, query_date, horizon
    )
    rank_window = Window.partitionBy("patient_id").orderBy(
        F.desc("contribution"), "feature_id", "kind"
    )
    positive_factors = model.contributions(scoring_features).where("contribution > 0")
    top_factors = positive_factors.withColumn(
        "factor_rank", F.row_number().over(rank_window)
    ).where(f"factor_rank <= {per_patient}")
    factors_with_codes = model.dictionary.attach(top_factors, model.dictionary.entries)
    return factors_with_codes.select(
        "patient_id", "factor_rank", "event_id", "kind", "raw_value", "contribution"
    )


def risk_backtest(
    spark: SparkSession,
    data_dir: str,
    query_date: datetime.date = datetime.date(2023, 1, 1),
    bands: int = 10,
    horizon: Horizon = Horizon(),
) -> DataFrame:
    """Backtest point-in-time risk scores against the deaths in the prediction gap after the query date.

    Training examples end a fixed gap before each death, unlike live queries, so validation metrics are
    optimistic. This job instead scores the patients alive on the query date, using only data up to that
    date, and counts their deaths in ``bands`` equal-width risk bands.
    """
    events, death_notices, dictionary = inputs.read_clinical_tables(spark, data_dir)
    deaths = cohort.get_deceased_patients(death_notices)
    past_events = cohort.with_dates(events).where(F.col("event_date") <= query_date)
    past_deaths = deaths.where(
        F.isnull("death_date") | (F.col("death_date") <= query_date)
    )
    model = RiskModel.fit(
        features.training_features(past_events, past_deaths, dictionary, horizon),
        dictionary,
    )

    risk_scores = model.score(
        features.features_at(events, dictionary, [query_date], horizon)
    )
    outcomes = cohort.label_survivors(
        risk_scores.withColumn("query_date", F.lit(query_date)), death_notices, horizon
    )
    return outcomes.groupBy(
        F.expr(f"int(least(floor(risk * {bands}), {bands - 1})) AS risk_band")
    ).agg(
        F.count("*").alias("n_patients"),
        F.sum("label").alias("n_deaths"),
        F.avg("risk").alias("mean_risk"),
    )
