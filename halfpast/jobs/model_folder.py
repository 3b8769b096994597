"""Convert a directory of model files into the tables that both jobs read."""

from __future__ import annotations

import json
import pickle
from collections.abc import Callable
from functools import partial
from pathlib import PurePosixPath
from typing import NamedTuple, TypeVar

from pyspark.sql import SparkSession

from halfpast.models.hmm import RegimeModel
from halfpast.models.trees import TreeModel
from halfpast.settings import LAGS, LagLayout
from halfpast.sources import lightgbm_text
from halfpast.sources.inert_pickle import load_pickled_attributes
from halfpast.sources.model_import import from_hmm_attributes, from_lightgbm_dump
from halfpast.sources.models import MAIN_MODEL, write_regime_models, write_tree_models
from halfpast.storage import DirectoryEntry, FileSystem

# Subdirectory of the input directory that contains the regime models.
REGIME_FOLDER = "HMM"

Model = TypeVar("Model")


class ImportedModels(NamedTuple):
    """Models imported from a directory, keyed by file name."""

    trees: dict[str, TreeModel]
    regimes: dict[str, RegimeModel]


def import_model_folder(
    spark: SparkSession,
    input_folder: str,
    model_folder: str,
    main: str | None = None,
    lags: LagLayout = LAGS,
) -> ImportedModels:
    """Convert all model files and atomically write the tables to a new ``model_folder``.

    Tree models are read from the top level of ``input_folder`` as LightGBM text (``.txt``), a
    LightGBM dump (``.json``), or a pickled booster or regressor (``.pkl``). The file given by
    ``main`` (default: the first by name) becomes the scoring model; the others are named after
    their file stems. Regime models are read from ``HMM`` as pickles or JSON attributes and numbered
    from 1 in file name order. Pickles are parsed as plain data, so their libraries are not required
    and no embedded code is executed.
    """
    fs = FileSystem(spark, input_folder)

    def load_model(
        entry: DirectoryEntry, parse: Callable[[str, bytes], Model]
    ) -> Model:
        try:
            return parse(PurePosixPath(entry.name).suffix, fs.read_bytes(entry.path))
        except (
            EOFError,
            LookupError,
            TypeError,
            ValueError,
            pickle.UnpicklingError,
        ) as exc:
            raise ValueError(f"cannot import {entry.path}: {exc!r}") from exc

    trees, regimes = {}, {}
    for entry in _list_model_files(fs, input_folder, ".txt", ".json", ".pkl"):
        is_main = entry.name == main if main else not trees
        name = MAIN_MODEL if is_main else PurePosixPath(entry.name).stem
        if model := load_model(entry, partial(_parse_tree_model, name=name, lags=lags)):
            trees[entry.name] = model
    for entry in _list_model_files(
        fs, f"{input_folder}/{REGIME_FOLDER}", ".json", ".pkl"
    ):
        regimes[entry.name] = load_model(
            entry, partial(_parse_regime_model, model_id=len(regimes) + 1)
        )

    if not (trees or regimes) or (main and main not in trees):
        raise FileNotFoundError(
            f"{input_folder} has no model file {main or ''}".rstrip()
        )
    if len({model.name for model in trees.values()}) < len(trees):
        raise ValueError(
            f"two of the tree models {list(trees)} would get the same name"
        )
    with FileSystem(spark, model_folder).staged(model_folder) as staging_path:
        write_tree_models(spark, trees.values(), staging_path)
        write_regime_models(spark, regimes.values(), staging_path)
    return ImportedModels(trees, regimes)


def _list_model_files(
    fs: FileSystem, folder: str, *suffixes: str
) -> list[DirectoryEntry]:
    model_files = (
        e for e in fs.entries(folder) if e.name.endswith(suffixes) and not e.is_folder
    )
    return sorted(model_files, key=lambda entry: entry.name)


def _parse_tree_model(
    suffix: str, content: bytes, name: str, lags: LagLayout
) -> TreeModel | None:
    """Parse a LightGBM model; return None for other content, such as notes or a pickled scaler."""
    if suffix == ".json":
        dump = json.loads(content)
        return from_lightgbm_dump(dump, name, lags) if "tree_info" in dump else None
    candidates = [content.decode(errors="replace")]
    if suffix == ".pkl":
        attributes = load_pickled_attributes(content)
        candidates = (attributes.get("_Booster") or attributes).values()
    for candidate in candidates:
        if isinstance(candidate, str) and lightgbm_text.is_model_text(candidate):
            return from_lightgbm_dump(
                lightgbm_text.parse_model_text(candidate), name, lags
            )
    return None


def _parse_regime_model(suffix: str, content: bytes, model_id: int) -> RegimeModel:
    deserialize = json.loads if suffix == ".json" else load_pickled_attributes
    return from_hmm_attributes(deserialize(content), model_id)
