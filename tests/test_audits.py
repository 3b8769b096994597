"""Tests for audits of dataset consistency and of live versus final predictions."""

import pyarrow.compute as pc
import pytest

from halfpast.operators.audit import audit_dataset
from tests.support import make_dataset, day


def rows_of(spark, columns, *rows):
    records = [
        dict(zip(["stock_id", "trade_date", *columns], row, strict=True))
        for row in rows
    ]
    return make_dataset(
        spark, [{**row, "trade_date": day(row["trade_date"])} for row in records]
    )


def test_detects_inconsistencies_at_build_boundaries(spark):
    dataset = rows_of(
        spark,
        ["ret_d_2", "ret_d_1", "target", "market_regime", "sample_weight"],
        ("A", 2, None, None, 1.0, 2, 0.5),
        ("B", 2, None, 7.0, None, 1, 0.6),
        ("A", 3, None, 1.0, 2.0, None, None),
        ("B", 3, 7.0, 7.0, 5.0, None, -0.1),
        ("A", 9, None, 2.5, None, 0, 1.0),
    )
    assert sorted(audit_dataset(dataset).collect()) == [
        ("A", day(2), 0, 0, 0, 1, False, False),
        ("A", day(3), 1, 0, 0, None, False, True),
        ("A", day(9), 2, 1, 1, 0, True, True),
        ("B", day(2), 0, 0, 0, 1, True, False),
        ("B", day(3), 0, 0, 0, None, False, False),
    ]
