"""The four mortality classifiers, trained on sparse, unscaled vectors."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.operators import metrics
from eventlearn.operators.histogram_trees import HistogramTrees
from eventlearn.operators.svm import SquaredHingeSVC
from eventlearn.settings import ROWS_PER_TASK

_MAX_ITERATIONS = 2_000

# Estimator factories that take C and the number of training rows. MLlib averages the loss over the
# n rows, so a penalty of 1 / (C * n) minimizes C times the summed loss plus half the squared weights.
ESTIMATORS: dict[str, Callable[[float, int], Estimator]] = {
    "logistic": lambda c, n: LogisticRegression(
        regParam=1 / (c * n), standardization=False, maxIter=_MAX_ITERATIONS
    ),
    "svm": lambda c, n: SquaredHingeSVC(c),
    "tree": lambda c, n: HistogramTrees(depth=5),
    "gbt": lambda c, n: HistogramTrees(depth=6, n_trees=50, rate=0.17),
}

# A pass over sparse rows is cheap, so each additional core needs this many rows to justify its overhead.
_ROWS_PER_CORE = 25_000

# A fit alternates between short jobs and solver steps, so concurrent fits keep the executors busy.
CONCURRENT_FITS = 12


@dataclass(frozen=True)
class Trial:
    """A model configuration to fit. ``c`` is the inverse regularization strength; ``fold`` is held out, if given."""

    model: str
    c: float = 1.0
    fold: int | None = None


@contextmanager
def _cache_examples(examples: DataFrame) -> Iterator[DataFrame]:
    """Cache the examples with an equal number of partitions per core used, since each pass waits for the slowest."""
    spark = examples.sparkSession
    n_rows = examples.count()
    n_cores = min(spark.sparkContext.defaultParallelism, 2 + n_rows // _ROWS_PER_CORE)
    cached = examples.repartition(
        n_cores * (1 + n_rows // (n_cores * ROWS_PER_TASK.get(spark)))
    ).persist()
    try:
        yield cached
    finally:
        cached.unpersist()


def _fit_one(examples: DataFrame, trial: Trial) -> tuple[Model, int]:
    spark = examples.sparkSession
    train_df = (
        examples if trial.fold is None else examples.where(f"fold <> {trial.fold}")
    )
    n_rows = train_df.count()
    if n_rows == 0:
        raise ValueError(f"There are no training examples for {trial}")
    model = ESTIMATORS[trial.model](trial.c, n_rows).fit(train_df)
    if trial.model == "logistic":
        if model.summary.totalIterations >= _MAX_ITERATIONS:
            raise ArithmeticError(
                f"{trial} has not converged after {_MAX_ITERATIONS} iterations"
            )
        # Clear the training summary, which references the session. It would be serialized with every
        # scoring task, and that fails once anything in the session has used an Observation.
        model._java_obj.setSummary(spark._jvm.scala.Option.empty())
    return model, n_rows


def fit_trials(
    examples: DataFrame, trials: Sequence[Trial]
) -> dict[Trial, tuple[Model, int]]:
    """Fit the trials concurrently on one cached dataset. Returns each trial's model and training row count."""
    spark = examples.sparkSession
    fold_columns = ["fold"] if any(trial.fold is not None for trial in trials) else []
    with _cache_examples(
        examples.select("label", "features", *fold_columns)
    ) as cached, ThreadPoolExecutor(CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(_fit_one), cached, trial)
            for trial in trials
        ]
        return {trial: future.result() for trial, future in zip(trials, futures)}


def fit(examples: DataFrame, model_name: str, c: float = 1.0) -> Model:
    """Fit one of the ``ESTIMATORS`` to the ``label`` and sparse ``features`` of the examples."""
    [(model, _)] = fit_trials(examples, [Trial(model_name, c)]).values()
    return model


def save(model: Model, path: str) -> None:
    """Save any model to a new directory as a ``PipelineModel``."""
    (model if isinstance(model, PipelineModel) else PipelineModel([model])).save(path)


def predict_with_stored(path: str, df: DataFrame) -> DataFrame:
    """Replace ``features`` with a saved model's ``score`` (probability if available, else margin) and ``prediction``."""
    predictions = PipelineModel.load(path).transform(df)
    score = positive_score(
        "probability" if "probability" in predictions.columns else "rawPrediction"
    )
    return predictions.select(
        *df.drop("features").columns,
        score.alias("score"),
        F.col("prediction").cast("int"),
    )


def weights(spark: SparkSession, linear_model: Model) -> DataFrame:
    """Return a linear model's ``weight`` per vector ``position``, with the intercept at position -1."""
    values = np.r_[linear_model.intercept, linear_model.coefficients.toArray()]
    return spark.createDataFrame(
        pa.table({"position": np.arange(len(values)) - 1, "weight": values})
    )


def positive_score(column: str) -> Column:
    """Extract the positive class score from a model's output vector column."""
    return vector_to_array(column)[1]


def evaluate(
    train_df: DataFrame, test_df: DataFrame, trials: Sequence[Trial]
) -> DataFrame:
    """Fit each trial on ``train_df`` and compute its metrics on ``test_df``, limited to its held-out fold if set."""
    return validate(fit_trials(train_df, trials), test_df)


def validate(
    fitted_trials: Mapping[Trial, tuple[Model, int]], test_df: DataFrame
) -> DataFrame:
    """Compute metrics for each ``fit_trials`` result on ``test_df``, limited to the trial's held-out fold if set."""
    predictions = []
    for trial, (model, n_train) in fitted_trials.items():
        eval_df = (
            test_df if trial.fold is None else test_df.where(f"fold = {trial.fold}")
        )
        trial_columns = {
            "model": F.lit(trial.model),
            "c": F.lit(trial.c),
            "fold": F.lit(trial.fold).cast("int"),
            "n_train": F.lit(n_train).cast("bigint"),
        }
        predictions.append(
            model.transform(eval_df)
            .select("label", "prediction")
            .withColumns(trial_columns)
        )
    keys = ["model", "c", "fold", "n_train"]
    report = metrics.compute_metrics(
        reduce(DataFrame.unionByName, predictions), keys, "label", "prediction"
    )
    return report.selectExpr(
        *keys, "n", "tp + fn AS positives", *metrics.COUNTS, *metrics.METRICS
    )
