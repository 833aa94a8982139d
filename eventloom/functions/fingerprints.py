"""Hashes of Python values that, unlike hashes of their pickles, are stable across processes."""

from __future__ import annotations

import inspect
from collections.abc import Mapping, Sequence, Set
from hashlib import sha256
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa


def fingerprint(value: Any) -> str:
    """Return a deterministic SHA-256 digest of a value.

    Objects are hashed by class name and attributes. Functions and classes are hashed by name only.
    """
    return sha256(repr(_get_fingerprint_state(value)).encode()).hexdigest()


def _get_fingerprint_state(value: Any) -> Any:
    if isinstance(value, (str, bytes)):
        return value
    if isinstance(value, np.ndarray) and value.dtype != object:
        return value.dtype.str, value.shape, sha256(value.tobytes()).hexdigest()
    if isinstance(value, pd.DataFrame):
        return value.to_dict("list")
    if isinstance(value, pa.Table):
        return sorted(map(repr, value.to_pylist()))
    if isinstance(value, Mapping):
        return sorted(map(fingerprint, value.items()))
    if isinstance(value, Set):
        return sorted(map(fingerprint, value))
    if isinstance(value, (Sequence, np.ndarray)):
        return list(map(fingerprint, value))
    if inspect.isroutine(value) or inspect.isclass(value):
        return value.__qualname__
    if not hasattr(value, "__dict__"):
        return value
    return type(value).__qualname__, fingerprint(
        {**_get_class_attributes(type(value)), **vars(value)}
    )


def _get_class_attributes(cls: type) -> dict[str, Any]:
    members = inspect.getmembers_static(
        cls, lambda member: not hasattr(member, "__get__")
    )
    return {name: member for name, member in members if not name.startswith("_")}
