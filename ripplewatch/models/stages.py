"""Base classes for Spark ML estimators and models, with parameter handling and persistence.

A stage declares its parameters as :class:`Setting` attributes. These are ordinary ``Param``s,
so they work with param maps, grids and ``CrossValidator``. A stage is saved as Spark's
``metadata`` alongside the Parquet tables described in :mod:`.store`; nothing is pickled.
"""

from collections.abc import Callable
from dataclasses import asdict, is_dataclass
from types import SimpleNamespace
from typing import Any, Self

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)

from ripplewatch.models.base import ModelError
from ripplewatch.sources.storage import Folder

_CONVERTERS = {
    bool: TypeConverters.toBoolean,
    int: TypeConverters.toInt,
    float: TypeConverters.toFloat,
    str: TypeConverters.toString,
    tuple: TypeConverters.toListString,
}


class Setting(Param):
    """A ``Param`` named after its class attribute, with its type inferred from its default."""

    def __init__(
        self, default: Any, doc: str, converter: Callable[[Any], Any] | None = None
    ):
        super().__init__(
            Params._dummy(), "", doc, converter or _CONVERTERS[type(default)]
        )
        self.default = default

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name


class Stage(Params, MLWritable, MLReadable):
    """A pipeline stage that accepts parameters positionally in declaration order, or by keyword."""

    def __init__(self, *args: Any, **kwargs: Any):
        super().__init__()
        if len(args) > len(self.params):
            raise TypeError(
                f"{type(self).__name__} has only {len(self.params)} settings"
            )
        self._setDefault(**{param.name: param.default for param in self.params})
        self.setParams(
            **{param.name: value for param, value in zip(self.params, args)}, **kwargs
        )

    @property
    def params(self) -> list[Param]:
        # Spark's implementation finds params by evaluating every attribute, even a model's UDF.
        members = (
            member
            for base in reversed(type(self).mro())
            for member in vars(base).values()
        )
        return [
            getattr(self, member.name)
            for member in members
            if isinstance(member, Setting)
        ]

    @property
    def settings(self) -> SimpleNamespace:
        """The current value of every parameter."""
        return SimpleNamespace(
            **{param.name: self.getOrDefault(param) for param in self.params}
        )

    def setParams(self, **kwargs: Any) -> Self:
        if unknown := kwargs.keys() - {param.name for param in self.params}:
            raise TypeError(
                f"{type(self).__name__} has no setting {', '.join(sorted(unknown))}"
            )
        return self._set(**kwargs)

    def write_tables(self, version_folder: Folder) -> None:
        """Write the stage's fitted state, if any."""

    @classmethod
    def read_tables(cls, version_folder: Folder) -> Self:
        """Restore a stage from its saved tables, with default parameter values."""
        return cls()

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class Trainer(Stage, Estimator):
    """Base class for estimators that have no state other than their parameters."""


class Trained(Stage, Model):
    """Base class for models. Dataclass subclasses hold their fitted state in their fields."""

    def __post_init__(self):
        Stage.__init__(self)


class _StageWriter(MLWriter):
    def __init__(self, stage: Stage):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        stage = self._stage
        folder = Folder(self.sparkSession, path)
        if folder.has_data():
            raise FileExistsError(
                f"{path} is not empty; use write().overwrite() to replace it"
            )
        explicit_params = {
            p.name: stage.getOrDefault(p) for p in stage.params if stage.isSet(p)
        }
        json_params = {
            name: asdict(x) if is_dataclass(x) else x
            for name, x in explicit_params.items()
        }
        # Write the metadata last so that an interrupted save cannot be loaded.
        stage.write_tables(folder)
        DefaultParamsWriter.saveMetadata(
            stage, folder.path, folder.spark, paramMap=json_params
        )


class _StageReader(MLReader):
    def __init__(self, kind: type[Stage]):
        super().__init__()
        self._kind = kind

    def load(self, path: str) -> Stage:
        stage_cls = self._kind
        folder = Folder(self.sparkSession, path)
        if not (folder / "metadata").has_data():
            raise ModelError(f"no stage is saved in {path}")
        metadata = DefaultParamsReader.loadMetadata(folder.path, folder.spark)
        if metadata["class"] != f"{stage_cls.__module__}.{stage_cls.__name__}":
            raise ModelError(
                f"{path} holds a {metadata['class']}, not a {stage_cls.__name__}"
            )
        stage = stage_cls.read_tables(folder)._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(stage, metadata)
        return stage
