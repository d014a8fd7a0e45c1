"""Save and load versioned models for reuse across runs."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tallyard.errors import ModelNotFoundError
from tallyard.models.base import Model, UntrainedModel
from tallyard.models.linear import LinearModel, LogisticModel
from tallyard.models.trees import ForestModel, TreeModel
from tallyard.sources.versions import VersionedFolder

_MODEL_CLASSES = {
    cls.__name__: cls
    for cls in (LinearModel, LogisticModel, TreeModel, ForestModel, UntrainedModel)
}


@dataclass(frozen=True)
class SavedModel:
    """A model and the metadata from its training run, such as the train/test split settings."""

    model: Model
    notes: dict

    def split_settings(self) -> dict:
        """Return the test fraction and seed needed to reproduce this model's holdout set."""
        if "split" not in self.notes:
            raise ValueError(
                "This model was not saved by a training job, so there are no held-out rows to judge it on"
            )
        return self.notes["split"]


def save_model(spark: SparkSession, model: Model, folder: str, **notes: object) -> None:
    """Save the model as the folder's current version.

    Earlier versions remain on disk, and readers see the previous version until the commit completes.
    """
    versions = VersionedFolder(spark, folder)
    if versions.manifest and not model.is_trained:
        raise ValueError(
            f"There were no rows to train on, so the model in {folder} is kept"
        )
    part = versions.new_part()
    state = model.dump(versions.path(part))
    class_name = type(model).__name__
    versions.commit(
        {
            "kind": class_name,
            "features": model.features,
            "state": state,
            "part": part,
            "notes": notes,
        }
    )


def load_model(spark: SparkSession, folder: str) -> SavedModel:
    """Load the folder's current model. Raises ``ModelNotFoundError`` if none has been saved there."""
    versions = VersionedFolder(spark, folder)
    manifest = versions.manifest
    if manifest is None or "kind" not in manifest:
        raise ModelNotFoundError(
            f"No saved model in {folder}; run the training job with this model folder first"
        )
    model = _MODEL_CLASSES[manifest["kind"]].restore(
        tuple(manifest["features"]), manifest["state"], versions.path(manifest["part"])
    )
    return SavedModel(model, manifest["notes"])
