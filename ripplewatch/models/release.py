"""Publish newly trained models after verifying that they survive a save/load round trip."""

from functools import partial

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame

from ripplewatch.models.base import ModelError
from ripplewatch.models.chains import fingerprint
from ripplewatch.models.versions import Saved, ModelVersionStore
from ripplewatch.session import run_concurrently
from ripplewatch.sources.storage import Folder


def publish_models(
    folder: Folder, *models: Saved, rescoring: DataFrame | None = None
) -> list[Saved]:
    """Save the models as a single version and return the reloaded copies.

    The version is promoted only if the reloaded nodes and settings match the originals, a check
    that needs no data scan. If ``rescoring`` is given, the original and reloaded models must also
    produce identical predictions on it.
    """
    version_store = ModelVersionStore(folder, *map(type, models))
    version = version_store.add(*models)
    reloaded = version_store.read(version)
    if [model.contents for model in models] != [model.contents for model in reloaded]:
        raise ModelError(f"the models saved in {folder.path} differ when reloaded")

    if rescoring is not None:
        stage_lists = (
            [m for m in group if isinstance(m, Transformer)]
            for group in (models, reloaded)
        )
        tasks = (
            partial(fingerprint, PipelineModel(stages), rescoring)
            for stages in stage_lists
        )
        original_fingerprint, reloaded_fingerprint = run_concurrently(
            folder.spark, *tasks
        )
        if original_fingerprint != reloaded_fingerprint:
            raise ModelError(
                f"the models in {folder.path} predict differently when reloaded"
            )
    version_store.promote(version, verify=False)
    return reloaded
