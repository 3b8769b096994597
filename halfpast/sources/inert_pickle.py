"""Extract numbers and strings from a pickled model without executing or importing its code.

A pickle executes code by referencing a callable that the unpickler then invokes. Here every global
resolves to a stub that only records its arguments, so unpickling can only produce plain data.
"""

from __future__ import annotations

import io
import pickle
from typing import Any

import numpy as np


class _StubObject:
    """Placeholder for any unpickled object or call result."""

    def __new__(cls, *args: Any, **_: Any) -> _StubObject:
        instance = super().__new__(cls)
        instance.arguments, instance.state = args, None
        return instance

    def __setstate__(self, state: Any) -> None:
        self.state = state

    def _ignore(self, *_: Any) -> None:
        """Discard items added to unknown container types, as they are not model parameters."""

    __setitem__ = add = append = extend = _ignore


class _StubUnpickler(pickle.Unpickler):
    def find_class(self, module: str, name: str) -> type:
        return type(name, (_StubObject,), {})


def load_pickled_attributes(content: bytes) -> dict[str, Any]:
    """Return a pickled object's attributes, converting nested objects to attribute dicts."""
    attributes = _to_plain_value(_StubUnpickler(io.BytesIO(content)).load(), depth=2)
    if not isinstance(attributes, dict):
        raise ValueError("the pickle holds no object with attributes")
    return attributes


def _to_plain_value(value: Any, depth: int) -> Any:
    if not isinstance(value, _StubObject):
        return value
    match type(value).__name__, value.arguments, value.state:
        case "_reconstruct", _, (_, shape, dtype, is_fortran, bytes() as data):
            return _decode_float_array(data, dtype, shape, "F" if is_fortran else "C")
        case "_frombuffer", (data, dtype, shape, "C" | "F" as order), _:
            return _decode_float_array(data, dtype, shape, order)
        case _, _, dict() as attributes if depth:
            return {
                name: _to_plain_value(attr, depth - 1)
                for name, attr in attributes.items()
            }
    return None


def _decode_float_array(
    data: bytes, dtype: _StubObject, shape: tuple[int, ...], order: str
) -> np.ndarray | None:
    """Decode a float32 or float64 array, or return None for any other dtype."""
    type_code = dtype.arguments[0]
    byte_order = dtype.state[1]
    if type_code not in ("f4", "f8") or byte_order not in ("<", ">"):
        return None
    return (
        np.frombuffer(data, byte_order + type_code)
        .reshape(shape, order=order)
        .astype(float)
    )
