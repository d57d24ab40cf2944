"""Time-limited model selection for binary classifiers."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from dataclasses import astuple, dataclass

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from spendtrail.scratch import checkpoint
from spendtrail.sources.literal import create_literal_df


@dataclass(frozen=True)
class Candidate:
    """An MLlib classifier class and its hyperparameters."""

    kind: type[Estimator]
    settings: dict


# Ordered by training cost, cheapest first. The random forest disables bootstrapping because each weighted row
# represents many identical examples.
CANDIDATES = (
    Candidate(LogisticRegression, {"regParam": 1e-4}),
    Candidate(LogisticRegression, {"regParam": 1e-2, "elasticNetParam": 0.5}),
    Candidate(
        RandomForestClassifier,
        {
            "numTrees": 20,
            "maxDepth": 5,
            "minWeightFractionPerNode": 0.005,
            "bootstrap": False,
            "seed": 7,
        },
    ),
    Candidate(
        GBTClassifier,
        {
            "maxIter": 8,
            "maxDepth": 3,
            "stepSize": 0.2,
            "minWeightFractionPerNode": 0.005,
            "seed": 7,
        },
    ),
)


@dataclass(frozen=True)
class Trial:
    """The result of training one candidate. A metric is null if it is undefined on the validation set."""

    trial_id: int
    model_kind: str
    settings: str
    status: str
    held_out_auc: float | None = None
    held_out_log_loss: float | None = None
    seconds: float | None = None


@dataclass(frozen=True)
class SearchResult:
    model: PipelineModel
    best: Trial
    trials: list[Trial]

    def leaderboard(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per trial."""
        schema = (
            "trial_id int, model_kind string, settings string, status string, "
            "held_out_auc double, held_out_log_loss double, seconds double, is_best boolean"
        )
        return create_literal_df(
            spark,
            [(*astuple(trial), trial == self.best) for trial in self.trials],
            schema,
        )


def build_assembler(feature_cols: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(feature_cols), outputCol="features")


def weighted_examples(
    df: DataFrame, feature_cols: Sequence[str], target_col: str, *extra_cols: str
) -> DataFrame:
    """Aggregate identical examples into one row of ``features``, ``label`` and ``weight``, yielding the same model.

    Count and flag features have low cardinality, so training iterates over a small table regardless of input size.
    """
    label = (
        col(target_col)
        .cast("double")
        .alias("label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}})
    )
    weighted_df = df.groupBy(*feature_cols, target_col, *extra_cols).agg(
        count("*").cast("double").alias("weight")
    )
    # Sort to fix the floating-point summation order, which makes training deterministic.
    sorted_df = weighted_df.sortWithinPartitions(*weighted_df.columns)
    return checkpoint(
        build_assembler(feature_cols)
        .transform(sorted_df)
        .select("features", label, "weight", *extra_cols)
    )


def with_score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the model's probability of the positive class as ``score``."""
    return model.transform(df).select(
        *df.columns, vector_to_array(col("probability"))[1].alias("score")
    )


def fit_probability_scorer(
    train_df: DataFrame, feature_cols: Sequence[str], target_col: str
) -> Callable[[DataFrame], DataFrame]:
    """Fit a logistic regression and return a function that adds its ``score`` column.

    If the training data has only one class, the score is that label. If it is empty, the score is 0.
    """
    examples = weighted_examples(train_df, feature_cols, target_col)
    labels = [row.label for row in examples.select("label").distinct().collect()]
    if len(labels) < 2:
        return lambda df: df.withColumn("score", lit(max(labels, default=0.0)))
    model = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-9).fit(
        examples
    )
    return lambda df: with_score(
        PipelineModel([build_assembler(feature_cols), model]), df
    )


def search_classifier(
    df: DataFrame,
    feature_cols: Sequence[str],
    target_col: str = "converted",
    timeout_minutes: float = 10,
    candidates: Sequence[Candidate] = CANDIDATES,
    parallelism: int = 4,
) -> SearchResult:
    """Train the candidates on rows where ``held_out`` is false and select the best on the held-out rows.

    Candidates are ranked by highest ROC AUC, then lowest log loss. Unfinished trials are cancelled on timeout, except
    for the first, which always runs to completion.
    """
    deadline = time.monotonic() + 60 * timeout_minutes
    spark = df.sparkSession
    examples = weighted_examples(df, feature_cols, target_col, "held_out")
    split_labels = examples.select("held_out", "label").distinct().collect()
    if {row.label for row in split_labels} != {0.0, 1.0}:
        raise ValueError(
            f"Training needs rows of both classes of {target_col!r}, 0 and 1."
        )
    num_held_out_classes = sum(row.held_out for row in split_labels)
    job_tag = f"model-search-{uuid.uuid4().hex}"

    def run_trial(candidate: Candidate) -> tuple[PipelineModel, dict[str, float]]:
        spark.sparkContext.addJobTag(job_tag)
        start_time = time.monotonic()
        model = candidate.kind(weightCol="weight", **candidate.settings).fit(
            examples.where("NOT held_out")
        )
        metrics = _evaluate(
            model.transform(examples.where("held_out")), num_held_out_classes
        )
        return PipelineModel([build_assembler(feature_cols), model]), {
            **metrics,
            "seconds": time.monotonic() - start_time,
        }

    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_trial), candidate)
            for candidate in candidates
        ]
        try:
            futures[0].result()
            wait(futures, timeout=max(0.0, deadline - time.monotonic()))
        finally:
            timed_out = [future for future in futures if not future.done()]
            running = [future for future in timed_out if not future.cancel()]
            while wait(running, timeout=0.05).not_done:
                spark.sparkContext.cancelJobsWithTag(job_tag)

    trials = [
        _build_trial(trial_id, candidates[trial_id - 1], future, future in timed_out)
        for trial_id, future in enumerate(futures, 1)
    ]
    finished = [trial for trial in trials if trial.status == "finished"]
    best = max(
        finished,
        key=lambda trial: (trial.held_out_auc or 0, -(trial.held_out_log_loss or 0)),
    )
    return SearchResult(futures[best.trial_id - 1].result()[0], best, trials)


def _evaluate(predictions: DataFrame, num_classes: int) -> dict[str, float]:
    metrics = {}
    if num_classes == 2:
        metrics["held_out_auc"] = BinaryClassificationEvaluator(
            weightCol="weight", numBins=0
        ).evaluate(predictions)
    if num_classes:
        evaluator = MulticlassClassificationEvaluator(
            weightCol="weight", metricName="logLoss"
        )
        metrics["held_out_log_loss"] = evaluator.evaluate(predictions)
    return metrics


def _build_trial(
    trial_id: int, candidate: Candidate, future: Future, timed_out: bool
) -> Trial:
    base_fields = (
        trial_id,
        candidate.kind.__name__,
        json.dumps(candidate.settings, sort_keys=True),
    )
    if timed_out:
        return Trial(*base_fields, "out_of_time")
    if error := future.exception():
        return Trial(*base_fields, f"failed: {error}".splitlines()[0])
    return Trial(*base_fields, "finished", **future.result()[1])
