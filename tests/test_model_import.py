"""Tests for importing models from other libraries. All models are synthetic."""

import json
import pickle
from collections import defaultdict, deque
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest

from halfpast.jobs.model_folder import import_model_folder
from halfpast.operators.scoring import score
from halfpast.sources.model_import import from_gaussian_hmm, from_lightgbm_dump
from halfpast.sources.models import (
    load_regime_models,
    load_tree_models,
    regime_model_to_rows,
)
from tests.support import column, make_dataset


def node(feature, decision_type, threshold, missing_type, left, right):
    left, right = (
        n if isinstance(n, dict) else {"leaf_value": n} for n in (left, right)
    )
    split = {
        "split_feature": feature,
        "decision_type": decision_type,
        "threshold": threshold,
    }
    null_handling = {"missing_type": missing_type, "default_left": False}
    return {**split, **null_handling, "left_child": left, "right_child": right}


def make_model_dump(*trees):
    return {
        "feature_names": ["ResidReturnD-1", "Volume-1", "Market_Regime"],
        "pandas_categorical": [["1.0", "2.0"]],
        "tree_info": [
            {"tree_index": n, "tree_structure": tree} for n, tree in enumerate(trees)
        ],
    }


def test_lightgbm_import_preserves_features_categories_and_null_handling(spark):
    dump = make_model_dump(
        node(0, "<=", 0.0, "None", 200, node(1, "<=", 500, "NaN", -100, -300)),
        node(2, "==", "0", "NaN", 50, -25),
    )
    feature_names = ["ret_d_1", "volume_t_1", "market_regime"]
    rows = [(0, 900, 1), (10, 500, 0), (10, None, 1), (None, 100, None)]
    dataset = make_dataset(
        spark, [dict(zip(feature_names, row, strict=True)) for row in rows]
    )
    scored_df = dataset.withColumn("score", score(from_lightgbm_dump(dump)))
    assert column(scored_df, "score", "stock_id") == [250, -125, -250, 175]


def test_lightgbm_import_rejects_unsupported_objectives_and_features():
    for objective in ("poisson", "regression sqrt"):
        with pytest.raises(ValueError, match="transforms the sum"):
            from_lightgbm_dump({**make_model_dump(), "objective": objective})
    with pytest.raises(ValueError, match="Spread"):
        from_lightgbm_dump({**make_model_dump(), "feature_names": ["Spread"]})


def test_fitted_gaussian_hmm_converts_to_table_rows():
    fitted_model = SimpleNamespace(
        startprob_=[0.6, 0.4],
        transmat_=[[0.9, 0.1], [0.2, 0.8]],
        means_=[[-1.0], [1.0]],
        covars_=[[[0.25]], [[0.5]]],
    )
    assert regime_model_to_rows(from_gaussian_hmm(fitted_model, 7)) == [
        (7, 0, 0.6, -1.0, 0.25, [0.9, 0.1], None),
        (7, 1, 0.4, 1.0, 0.5, [0.2, 0.8], None),
    ]


# Three trees: zero-as-missing with linear leaves, a categorical split, and a single leaf.
MODEL_TEXT = """tree
version=v3
objective=regression
feature_names=ResidReturnD-1 Volume-1 Market_Regime

Tree=0
num_leaves=3
split_feature=0 1
threshold=5 500
decision_type=4 10
left_child=-1 -2
right_child=1 -3
leaf_value=1 2 3
is_linear=1
leaf_const=10 20 30
num_features=0 2 1
leaf_features= 0 1  1
leaf_coeff= 0.5 0.25  2

Tree=1
num_leaves=2
split_feature=2
threshold=0
decision_type=9
left_child=-1
right_child=-2
leaf_value=10000 20000
cat_boundaries=0 1
cat_threshold=2

Tree=2
num_leaves=1
leaf_value=0.5

end of trees

pandas_categorical:[["1.0", "2.0"]]
"""


class MaliciousPickle:
    """Payload that creates a file when loaded by an unrestricted unpickler."""

    def __init__(self, path):
        self.path = path

    def __reduce__(self):
        return Path.touch, (self.path,)


def test_import_model_folder_writes_tables_without_executing_pickled_code(
    spark, tmp_path
):
    chain_params = {
        "startprob_": np.array([0.6, 0.4]),
        "transmat_": np.array([[0.9, 0.2], [0.1, 0.8]]).T,
    }
    tied_params = {
        "means_": np.array([[-1.0], [1.0]]),
        "_covars_": np.float32([[0.25]]),
    }
    mixture_params = {
        "weights_": [[0.5, 0.5], [1, 0]],
        "means_": [[[-1], [3]], [[0], [0]]],
    }
    extra_attrs = {
        "history": deque([1.0]),
        "params": defaultdict(list, a=[]),
        "seed": np.int64(3),
    }
    booster = SimpleNamespace(
        handle=MODEL_TEXT, trap=MaliciousPickle(tmp_path / "sprung"), **extra_attrs
    )
    contents = {
        "a_model.pkl": pickle.dumps(SimpleNamespace(_Booster=booster)),
        "saved.txt": MODEL_TEXT.replace("\n", "\r\n").encode(),
        "dumped.json": json.dumps(
            make_model_dump(node(0, "<=", 5.0, "Zero", 1, 2))
        ).encode(),
        "0_notes.txt": b"no model",
        "HMM/a.pkl": pickle.dumps(
            SimpleNamespace(**chain_params, **tied_params, **extra_attrs), protocol=4
        ),
        "HMM/b.pkl": pickle.dumps(
            SimpleNamespace(
                **chain_params, **mixture_params, covars_=np.ones((2, 1, 1))
            ),
            5,
        ),
    }
    source_dir = tmp_path / "files"
    output_dir = str(tmp_path / "models")
    (source_dir / "HMM").mkdir(parents=True)
    for name, content in contents.items():
        (source_dir / name).write_bytes(content)
    import_model_folder(spark, str(source_dir), output_dir)
    assert not (tmp_path / "sprung").exists()

    feature_names = ["ret_d_1", "volume_t_1", "market_regime"]
    rows = [(1, 900, 2), (0, 100, 1), (8, None, None), (None, 600, 0)]
    dataset = make_dataset(
        spark, [dict(zip(feature_names, row, strict=True)) for row in rows]
    )
    score_cols = {
        model.name: score(model) for model in load_tree_models(spark, output_dir)
    }
    actual = (
        dataset.withColumns(score_cols)
        .orderBy("stock_id")
        .select(*score_cols)
        .toPandas()
    )
    expected = [10010.5, 20045.5, 20002.5, 21230.5]
    assert actual.to_dict("list") == {
        "dumped": [1, 2, 2, 2],
        "main": expected,
        "saved": expected,
    }
    assert [
        regime_model_to_rows(model)[0]
        for model in load_regime_models(spark, output_dir)
    ] == [
        (1, 0, 0.6, -1.0, 0.25, [0.9, 0.1], None),
        (2, 0, 0.6, 1.0, 5.0, [0.9, 0.1], [(0.5, -1, 1), (0.5, 3, 1)]),
    ]

    (source_dir / "saved.txt").write_text(MODEL_TEXT[:300])
    with pytest.raises(ValueError, match="saved.txt.*cut off"):
        import_model_folder(spark, str(source_dir), str(tmp_path / "again"))
    assert not (tmp_path / "again").exists()
