"""Parse LightGBM's text model format into the nested structure of its JSON dump."""

from __future__ import annotations

import json
import re
from itertools import accumulate, pairwise

# decision_type is a bit field: categorical (bit 0), default left (bit 1), missing type (bits 2-3).
_MISSING_TYPES = ("None", "Zero", "NaN")
_IS_CATEGORICAL, _DEFAULT_LEFT = 1, 2


def is_model_text(text: str) -> bool:
    return text.split(maxsplit=1)[:1] == ["tree"]


def parse_model_text(text: str) -> dict:
    """Parse model text into the subset of ``Booster.dump_model()`` output needed for scoring."""
    body, end_marker, footer = text.partition("end of trees")
    if not end_marker:
        raise ValueError("the model's text is cut off")
    header, *trees = map(
        _parse_fields, re.split(r"^(?=Tree=)", body, flags=re.MULTILINE)
    )
    categories_match = re.search(r"^pandas_categorical:(.*)", footer, re.MULTILINE)
    return {
        "num_tree_per_iteration": int(header.get("num_tree_per_iteration", "1")),
        "average_output": "average_output" in header,
        "objective": header.get("objective"),
        "feature_names": header["feature_names"].split(),
        "pandas_categorical": categories_match and json.loads(categories_match[1]),
        "tree_info": [
            {"tree_index": int(tree["Tree"]), "tree_structure": _parse_tree(tree)}
            for tree in trees
        ],
    }


def _parse_fields(section: str) -> dict[str, str]:
    lines = (line.partition("=") for line in section.splitlines())
    return {name: value for name, _, value in lines}


def _numbers(tree: dict[str, str], name: str, dtype: type = int) -> list:
    return [dtype(token) for token in tree.get(name, "").split()]


def _parse_tree(tree: dict[str, str]) -> dict:
    leaves = _parse_leaves(tree)
    splits = _parse_splits(tree)
    for side in ("left_child", "right_child"):
        for split, child in zip(splits, _numbers(tree, side), strict=True):
            split[side] = splits[child] if child >= 0 else leaves[~child]
    children = _numbers(tree, "left_child") + _numbers(tree, "right_child")
    if 0 in children or len(set(children)) < len(children):
        raise ValueError(
            f"tree {tree['Tree']} needs one root and one parent for every other node"
        )
    return (splits or leaves)[0]


def _parse_leaves(tree: dict[str, str]) -> list[dict]:
    leaves = [{"leaf_value": value} for value in _numbers(tree, "leaf_value", float)]
    if tree.get("is_linear") == "1":
        features = _numbers(tree, "leaf_features")
        coeffs = _numbers(tree, "leaf_coeff", float)
        bounds = pairwise(accumulate(_numbers(tree, "num_features"), initial=0))
        linear_leaves = zip(
            leaves, _numbers(tree, "leaf_const", float), bounds, strict=True
        )
        for leaf, intercept, (start, end) in linear_leaves:
            terms = {
                "leaf_features": features[start:end],
                "leaf_coeff": coeffs[start:end],
            }
            leaf.update(terms, leaf_const=intercept)
    return leaves


def _parse_splits(tree: dict[str, str]) -> list[dict]:
    """Parse split nodes. A categorical threshold is the index of a bitset of 32-bit words."""
    masks = _numbers(tree, "cat_threshold")
    category_sets = [
        [
            code
            for code in range(32 * (end - start))
            if masks[start + code // 32] >> code % 32 & 1
        ]
        for start, end in pairwise(_numbers(tree, "cat_boundaries"))
    ]
    features = _numbers(tree, "split_feature")
    decision_types = _numbers(tree, "decision_type")
    thresholds = _numbers(tree, "threshold", float)
    splits = []
    for feature, flags, threshold in zip(
        features, decision_types, thresholds, strict=True
    ):
        condition = {"decision_type": "<=", "threshold": threshold}
        if flags & _IS_CATEGORICAL:
            condition = {
                "decision_type": "==",
                "threshold": "||".join(map(str, category_sets[int(threshold)])),
            }
        condition.update(
            default_left=bool(flags & _DEFAULT_LEFT),
            missing_type=_MISSING_TYPES[flags >> 2],
        )
        splits.append({"split_feature": feature, **condition})
    return splits
