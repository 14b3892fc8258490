"""Model versioning and promotion within a model folder.

Versions are immutable. Each is written in full, including the baseline its trees were trained on,
before an empty marker file promotes its models atomically. The folder therefore stays loadable
after a failure at any point, and regardless of the order in which training jobs run.
"""

from typing import ClassVar, Self

from ripplewatch.models.base import ModelError
from ripplewatch.sources.storage import Folder

BASE_VERSION = 0


class Saved:
    """A model that can be saved to a model folder. Classes in one ``family`` share versions."""

    family: ClassVar[str] = "health"

    @property
    def contents(self) -> tuple:
        """All state that affects predictions, as values that compare equal for identical models."""
        raise NotImplementedError

    def write_tables(self, version_folder: Folder) -> None:
        raise NotImplementedError

    @classmethod
    def read_tables(cls, version_folder: Folder) -> Self:
        raise NotImplementedError

    def deploy(self, folder: Folder) -> None:
        """Save this model as a new version in ``folder`` and promote it."""
        store = ModelVersionStore(folder, type(self))
        store.promote(store.add(self))

    @classmethod
    def load_current(cls, folder: Folder) -> Self:
        """Load the current version of this model, failing fast if any table is missing."""
        store = ModelVersionStore(folder, cls)
        return cls.read_tables(store.location(store.current))


class ModelVersionStore:
    """Manages versions of the given model classes. Version 0 is the tables at the folder root."""

    def __init__(self, folder: Folder, *model_classes: type[Saved]):
        (family,) = {model_cls.family for model_cls in model_classes}
        self._folder, self._kinds = folder, model_classes
        self._names = [model_cls.__name__.lower() for model_cls in model_classes]
        self._versions = folder / f"{family}_versions"
        self._promotions = folder / f"{family}_promotions"

    def location(self, version: int) -> Folder:
        return (
            self._folder
            if version == BASE_VERSION
            else self._versions / f"{version:06d}"
        )

    @property
    def current(self) -> int:
        """The version most recently promoted for all of this store's model classes."""
        for marker in reversed(self._promotions.names()):
            _, *model_names, version = marker.split("-")
            if set(model_names) >= set(self._names):
                return int(version)
        return BASE_VERSION

    @property
    def has_current(self) -> bool:
        return (self.location(self.current) / "model_nodes.parquet").exists()

    def add(self, *models: Saved) -> int:
        """Save the models under a new version number and return it."""
        if len({getattr(model, "baseline", model) for model in models}) > 1:
            raise ModelError("the models of one version must share their baseline")
        version = max(map(int, self._versions.names()), default=BASE_VERSION) + 1
        for model in models:
            model.write_tables(self.location(version))
        return version

    def read(self, version: int) -> list[Saved]:
        return [
            model_cls.read_tables(self.location(version)) for model_cls in self._kinds
        ]

    def promote(self, version: int, verify: bool = True) -> None:
        """Make a version current, first checking that it loads if ``verify`` is set.

        Promote an older version to roll back.
        """
        if verify:
            self.read(version)
        sequence_number = len(self._promotions.names())
        self._promotions.mark(
            "-".join([f"{sequence_number:06d}", *self._names, str(version)])
        )
