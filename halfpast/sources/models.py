"""Store models as portable parameter tables that cannot execute code when loaded.

A model folder contains ``regime_models.parquet``, ``tree_splits.parquet`` and
``tree_leaves.parquet``. Models are shipped to the executors, so their size is checked on load.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, lit, posexplode, size, struct, when

from halfpast.frames import collect_bounded, create_local_df, union_all
from halfpast.models.hmm import RegimeModel, build_mixture_model
from halfpast.models.trees import LeafModel, Split, Tree, TreeModel
from halfpast.sources.tables import OPTIONAL_MODEL_FIELDS, SCHEMAS, table_path
from halfpast.storage import FileSystem

MAIN_MODEL = "main"
MAX_REGIME_STATES = 10_000
MAX_TREE_NODES = 2_000_000

_TREE_TABLES = ("tree_splits", "tree_leaves")


def _get_model_schema(name: str) -> str:
    return f"{SCHEMAS[name]}, {OPTIONAL_MODEL_FIELDS[name]}"


def _read_model_table(spark: SparkSession, folder: str | None, name: str) -> DataFrame:
    if not folder or not FileSystem(spark, folder).exists(table_path(folder, name)):
        raise FileNotFoundError(f"the model folder {folder!r} has no {name} table")
    return spark.read.schema(_get_model_schema(name)).parquet(table_path(folder, name))


def _write_model_table(
    spark: SparkSession, rows: list[tuple], folder: str, name: str
) -> None:
    create_local_df(spark, rows, _get_model_schema(name)).coalesce(1).write.parquet(
        table_path(folder, name)
    )


def read_regime_states(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's hidden Markov models as one row per state."""
    return _read_model_table(spark, folder, "regime_models")


def explode_components(states_df: DataFrame) -> DataFrame:
    """Explode the output of :func:`read_regime_states` into one row per mixture component.

    A state without a mixture yields a single Gaussian component with weight 1.
    """
    key_cols = ["model_id", "state_no"]
    moment_cols = ["state_mean", "state_variance"]
    single_gaussian = array(struct(lit(1.0), *moment_cols)).cast(
        states_df.schema["components"].dataType
    )
    mixture = when(size("components") > 0, col("components")).otherwise(single_gaussian)
    other_cols = states_df.drop(*key_cols, *moment_cols, "components").columns
    exploded_df = states_df.select(
        "*", posexplode(mixture).alias("component_no", "component")
    )
    return exploded_df.select(*key_cols, "component_no", "component.*", *other_cols)


def load_regime_models(spark: SparkSession, folder: str) -> list[RegimeModel]:
    """Load all hidden Markov models in a folder, sorted by id. Raise if there are none."""
    states_df = read_regime_states(spark, folder)
    states_by_model = defaultdict(list)
    for row in sorted(collect_bounded(states_df, MAX_REGIME_STATES, "regime states")):
        states_by_model[row.model_id].append(row)
    if not states_by_model:
        raise ValueError(f"there is no regime model in {folder}")
    return [
        _build_regime_model(model_id, rows)
        for model_id, rows in states_by_model.items()
    ]


def _build_regime_model(model_id: int, states: list[Row]) -> RegimeModel:
    _, state_numbers, start, means, variances, trans, mixtures = zip(
        *states, strict=True
    )
    if state_numbers != tuple(range(len(states))) or any(
        len(row) != len(states) for row in trans
    ):
        raise ValueError(
            f"regime model {model_id} needs states 0, 1, ... and a move to each"
        )
    if any(mixtures):
        defaults = (
            [(1.0, mean, variance)]
            for mean, variance in zip(means, variances, strict=True)
        )
        components = [
            mixture or default
            for mixture, default in zip(mixtures, defaults, strict=True)
        ]
        return build_mixture_model(model_id, start, trans, components)
    if min(variances) <= 0:
        raise ValueError(f"regime model {model_id} has a variance that is not positive")
    return RegimeModel(model_id, *map(np.array, (start, trans, means, variances)))


def regime_model_to_rows(model: RegimeModel) -> list[tuple]:
    """Convert a model to rows of the ``regime_models`` table."""
    parameters = (model.start, model.means, model.variances, model.trans)
    mixtures = model.components or [None] * model.n_states
    states = zip(*(values.tolist() for values in parameters), mixtures, strict=True)
    return [(model.model_id, state_no, *state) for state_no, state in enumerate(states)]


def write_regime_models(
    spark: SparkSession, models: Iterable[RegimeModel], folder: str
) -> None:
    """Write regime models to a folder that :func:`load_regime_models` can read."""
    rows = [row for model in models for row in regime_model_to_rows(model)]
    _write_model_table(spark, rows, folder, "regime_models")


def load_tree_models(
    spark: SparkSession, folder: str, name: str | None = None
) -> list[TreeModel]:
    """Load a folder's tree models in name order, optionally filtered by ``name``."""
    nodes_df = union_all(
        _read_model_table(spark, folder, table) for table in _TREE_TABLES
    )
    if name is not None:
        nodes_df = nodes_df.filter(col("model_name") == name)
    nodes_by_model = defaultdict(list)
    for row in collect_bounded(nodes_df, MAX_TREE_NODES, "tree nodes"):
        nodes_by_model[row.model_name].append(row.asDict())
    return [
        build_tree_model(model_name, nodes_by_model[model_name])
        for model_name in sorted(nodes_by_model)
    ]


def load_tree_model(
    spark: SparkSession, folder: str, name: str = MAIN_MODEL
) -> TreeModel:
    """Load a tree model by name. Raise if it is not in the folder."""
    models = load_tree_models(spark, folder, name)
    if not models:
        raise ValueError(f"there is no tree model named {name!r} in {folder}")
    return models[0]


def write_tree_model(spark: SparkSession, model: TreeModel, folder: str) -> None:
    """Write a tree model to a folder that :func:`load_tree_model` can read."""
    write_tree_models(spark, [model], folder)


def write_tree_models(
    spark: SparkSession, models: Iterable[TreeModel], folder: str
) -> None:
    """Write tree models to shared split and leaf tables. Model names must be unique."""
    split_rows, leaf_rows = [], []
    for model, tree in ((model, tree) for model in models for tree in model.trees):
        key, node_ids, features = (
            (model.name, tree.tree_id),
            tree.node_ids,
            model.features,
        )
        for node, feature_index, *condition, left, right, zero_missing in tree.splits:
            child_ids = node_ids[left], node_ids[right]
            split_rows.append(
                (
                    *key,
                    node_ids[node],
                    features[feature_index],
                    *condition,
                    *child_ids,
                    zero_missing,
                )
            )
        for leaf in tree.leaves:
            intercept, feature_indices, coeffs = tree.lines.get(leaf, (None, [], []))
            terms = [
                (features[i], coeff)
                for i, coeff in zip(feature_indices, coeffs, strict=True)
            ]
            leaf_rows.append(
                (*key, node_ids[leaf], float(tree.values[leaf]), intercept, terms)
            )
    for table, rows in zip(_TREE_TABLES, (split_rows, leaf_rows), strict=True):
        _write_model_table(spark, rows, folder, table)


def build_tree_model(name: str, nodes: Iterable[dict]) -> TreeModel:
    """Build a model from its split and leaf table rows, given as dictionaries."""
    trees = defaultdict(dict)
    for node in nodes:
        trees[node["tree_id"]][node["node_id"]] = node
    used_features = {
        node.get("feature") for tree in trees.values() for node in tree.values()
    }
    used_features |= {
        term[0] for tree in trees.values() for n in tree.values() for term in _terms(n)
    }
    feature_to_index = {
        feature: index for index, feature in enumerate(sorted(used_features - {None}))
    }
    ensemble = [
        _build_tree(tree_id, trees[tree_id], feature_to_index)
        for tree_id in sorted(trees)
    ]
    return TreeModel(name, list(feature_to_index), ensemble)


def _build_tree(
    tree_id: int, nodes: dict[int, dict], feature_to_index: dict[str, int]
) -> Tree:
    """Build a tree, renumbering its nodes in breadth-first order from the root."""
    split_nodes = {
        node_id: node
        for node_id, node in nodes.items()
        if node.get("feature") is not None
    }
    child_ids = {
        node[side] for node in split_nodes.values() for side in ("left_id", "right_id")
    }
    bfs_order = list(nodes.keys() - child_ids)
    if (
        len(bfs_order) != 1
        or len(child_ids) != 2 * len(split_nodes)
        or not child_ids <= nodes.keys()
    ):
        raise ValueError(
            f"tree {tree_id} needs one root and one parent for every other node"
        )

    splits = []
    for index, node_id in enumerate(bfs_order):
        if node := split_nodes.get(node_id):
            condition = node["threshold"], tuple(node["categories"]), node["null_left"]
            left = len(bfs_order)
            children = (left, left + 1)
            zero_missing = bool(node.get("zero_missing"))
            splits.append(
                Split(
                    index,
                    feature_to_index[node["feature"]],
                    *condition,
                    *children,
                    zero_missing,
                )
            )
            bfs_order += [node["left_id"], node["right_id"]]
    values = [
        0.0 if node_id in split_nodes else nodes[node_id]["leaf_value"]
        for node_id in bfs_order
    ]
    leaf_models = {
        index: _build_linear_leaf(nodes[node_id], feature_to_index)
        for index, node_id in enumerate(bfs_order)
        if nodes[node_id].get("intercept") is not None or _terms(nodes[node_id])
    }
    return Tree(tree_id, bfs_order, np.array(values, dtype=float), splits, leaf_models)


def _terms(node: dict) -> list[tuple[str, float]]:
    return node.get("terms") or []


def _build_linear_leaf(leaf: dict, feature_to_index: dict[str, int]) -> LeafModel:
    terms = _terms(leaf)
    if leaf.get("intercept") is None or any(
        value is None for term in terms for value in term
    ):
        raise ValueError(
            f"a linear leaf of tree {leaf['tree_id']} lacks its intercept or a term"
        )
    feature_indices = [feature_to_index[name] for name, _ in terms]
    return LeafModel(
        float(leaf["intercept"]), feature_indices, [float(coeff) for _, coeff in terms]
    )
