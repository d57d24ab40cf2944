"""Versioned storage for fitted models and their tuning trials."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, when

from spendtrail.sources.folders import Folder, Revisions

_COMPLETE_MARKER = "_complete"
_SERVING = "_serving"


@dataclass(frozen=True)
class SavedModel:
    """A fully written version of a named model."""

    name: str
    version: int
    folder: Folder

    @property
    def location(self) -> str:
        return (self.folder / "model").path

    def load(self) -> PipelineModel:
        return PipelineModel.load(self.location)

    def trials(self) -> DataFrame:
        """Return the tuning trials, best first. The best trial includes the model's name, version and location."""
        model_metadata = {
            "model_name": self.name,
            "model_version": self.version,
            "model_location": self.location,
        }
        return (
            self.folder.spark.read.parquet((self.folder / "trials").path)
            .withColumns(
                {
                    column: when(col("is_best"), value)
                    for column, value in model_metadata.items()
                }
            )
            .orderBy(desc("is_best"), desc("held_out_auc"), "trial_id")
        )


class ModelStore:
    """A model registry laid out as ``<name>/<version>`` directories, with one serving version per name.

    Versions are never overwritten or deleted, and partially written versions are ignored.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def save(self, name: str, model: PipelineModel, trials_df: DataFrame) -> SavedModel:
        """Save a model as the next version of ``name`` and promote it to serving."""
        saved_model = self._version(name, max(self._numbers(name), default=0) + 1)
        model.save(saved_model.location)
        trials_df.coalesce(1).write.parquet((saved_model.folder / "trials").path)
        saved_model.folder.mark(_COMPLETE_MARKER)
        return self.serve(name, saved_model.version)

    def version(self, name: str, version: int) -> SavedModel:
        """Return the given version, raising ``ValueError`` if it is missing or incomplete."""
        saved_model = self._version(name, version)
        if _COMPLETE_MARKER not in saved_model.folder:
            raise ValueError(f"The model {name!r} has no version {version}.")
        return saved_model

    def serve(self, name: str, version: int) -> SavedModel:
        """Set the serving version of a model, e.g. to roll back."""
        saved_model = self.version(name, version)
        Revisions(self._folder / name / _SERVING).revise(str(version))
        return saved_model

    def serving(self, name: str) -> SavedModel | None:
        """Return the serving version, falling back to the latest if none has been set."""
        _, serving_version = Revisions(self._folder / name / _SERVING).newest()
        return (
            self.version(name, int(serving_version))
            if serving_version
            else self.latest(name)
        )

    def latest(self, name: str) -> SavedModel | None:
        """Return the latest complete version, or ``None`` if there is none."""
        newest_first = (
            self._version(name, version)
            for version in sorted(self._numbers(name), reverse=True)
        )
        return next(
            (
                saved_model
                for saved_model in newest_first
                if _COMPLETE_MARKER in saved_model.folder
            ),
            None,
        )

    def _numbers(self, name: str) -> list[int]:
        return [
            int(entry) for entry in (self._folder / name).names() if entry.isdigit()
        ]

    def _version(self, name: str, version: int) -> SavedModel:
        return SavedModel(name, version, self._folder / name / str(version))
