"""Registry of jobs by name, used by the CLI and by schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from eventlearn.plans import (
    agents,
    cohorts,
    deployment,
    evaluation,
    export,
    extraction,
    ingest,
    models,
    profiling,
    refresh,
    risk,
    stages,
    trees,
)
from eventlearn.streaming import agents as agent_streams
from eventlearn.streaming import clinical as clinical_streams
from eventlearn.streaming import scoring as scoring_streams

_FEATURES = (ingest, cohorts, extraction, export, profiling, refresh, stages)
_MODELS = (models, deployment, risk, evaluation, trees, agents)
_STREAMING = (clinical_streams, scoring_streams, agent_streams)

# Every public function defined in these modules is registered as a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (*_FEATURES, *_MODELS, *_STREAMING)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
