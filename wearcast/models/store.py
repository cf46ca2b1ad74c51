"""Versioned model storage.

A model directory contains numbered releases. Each has a feature catalog, named models, and optionally
a copy of one of them as ``best``. A name resolves to the latest complete release containing that model,
and uses that release's catalog. Saving one model never hides another, and partial writes are ignored.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

from wearcast.models.catalog import FeatureCatalog
from wearcast.models.linear import LinearModel
from wearcast.models.trees import BoostedModel, ForestModel
from wearcast.session import run_concurrently
from wearcast.sources.storage import Location

Model = LinearModel | ForestModel | BoostedModel

BEST_MODEL = "best"
_MANIFEST_FILE = "models.json"
_MODEL_TYPES = {
    model_type.__name__: model_type
    for model_type in (LinearModel, ForestModel, BoostedModel)
}
_RELEASE_PATTERN = re.compile(r"release-(\d+)")


@dataclass(frozen=True)
class Release:
    """A set of models saved together. ``types`` maps model names to class names."""

    folder: Location
    catalog: FeatureCatalog
    types: Mapping[str, str]
    best_name: str | None

    @classmethod
    def load(cls, folder: Location) -> "Release":
        return cls(
            folder,
            FeatureCatalog.load(folder),
            **(folder / _MANIFEST_FILE).read_json("model list"),
        )

    def resolve(self, name: str | None = None) -> str:
        """Resolve ``name`` to its canonical model name, defaulting to the best model."""
        name = (name or BEST_MODEL).lower()
        resolved_name = self.best_name if name == BEST_MODEL else name
        if resolved_name not in self.types:
            raise FileNotFoundError(
                f"Missing model '{name}': {self.folder} holds {', '.join(self.types)}"
            )
        return resolved_name

    def model(self, name: str | None = None) -> Model:
        """Load the model called ``name``, defaulting to the best model."""
        model_type = _MODEL_TYPES[self.types[self.resolve(name)]]
        folder = self.folder / (name or BEST_MODEL).lower()
        if not folder.exists():
            raise FileNotFoundError(f"Missing model '{name or BEST_MODEL}': {folder}")
        return model_type.load(folder)


@dataclass(frozen=True)
class ModelStore:
    """A directory of model releases. Concurrent writers are not supported."""

    folder: Location

    def publish(
        self,
        catalog: FeatureCatalog,
        models: Mapping[str, Model],
        best_name: str,
        promote: bool = True,
    ) -> None:
        """Save ``models`` to a new release under lowercase names, with a copy of ``best_name`` as ``best``.

        If ``promote`` is false, an existing best model is not superseded.
        """
        models_by_name = {name.lower(): model for name, model in models.items()}
        best = best_name.lower() if promote or not self.has_release() else None
        folder = self._release_folder(max(self._numbers(), default=0) + 1)
        catalog.save(folder)
        to_save = (
            {**models_by_name, BEST_MODEL: models_by_name[best]}
            if best
            else models_by_name
        )
        run_concurrently(
            folder.spark,
            [partial(model.save, folder / name) for name, model in to_save.items()],
        )
        types = {name: type(model).__name__ for name, model in models_by_name.items()}
        (folder / _MANIFEST_FILE).write_json({"types": types, "best_name": best})
        folder.mark_complete()

    def has_release(self) -> bool:
        """Return whether a complete release exists."""
        return any(self._manifests())

    def names(self) -> list[str]:
        """Return the canonical names of all available models, in the order they were first saved."""
        oldest_first = reversed(list(self._manifests()))
        return list(
            dict.fromkeys(
                name for _, manifest in oldest_first for name in manifest["types"]
            )
        )

    def load(self, name: str | None = None) -> Release:
        """Load the latest release containing the model ``name``, defaulting to the best model.

        Raises ``FileNotFoundError`` identifying the missing artifact.
        """
        name = (name or BEST_MODEL).lower()
        for folder, manifest in self._manifests():
            if (
                manifest["best_name"]
                if name == BEST_MODEL
                else name in manifest["types"]
            ):
                return Release.load(folder)
        if not self.has_release():
            raise FileNotFoundError(
                f"Missing saved models: nothing has been trained into {self.folder}"
            )
        raise FileNotFoundError(
            f"Missing model '{name}': {self.folder} holds {', '.join(self.names())}"
        )

    def _manifests(self) -> Iterator[tuple[Location, dict]]:
        """Yield the folder and manifest of each complete release, newest first."""
        for folder in map(self._release_folder, sorted(self._numbers(), reverse=True)):
            if folder.is_complete():
                yield folder, (folder / _MANIFEST_FILE).read_json("model list")

    def _numbers(self) -> list[int]:
        return [
            int(match[1])
            for match in map(_RELEASE_PATTERN.fullmatch, self.folder.names())
            if match
        ]

    def _release_folder(self, version: int) -> Location:
        return self.folder / f"release-{version:06d}"
