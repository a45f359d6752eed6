"""Naming helpers for columns from external sources."""

from collections.abc import Iterable
from itertools import chain, count


def make_unique_name(base_name: str, existing_names: Iterable[str]) -> str:
    """Return `base_name`, adding a numeric suffix starting at 2 on collision. Case-insensitive, like Spark."""
    existing_names = {name.lower() for name in existing_names}
    candidates = chain([base_name], (f"{base_name}_{suffix}" for suffix in count(2)))
    return next(name for name in candidates if name.lower() not in existing_names)
