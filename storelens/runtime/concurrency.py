"""Run independent Spark actions concurrently so that straggler tasks do not leave cores idle."""

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key", bound=Hashable)
Result = TypeVar("Result")


def map_concurrently(
    action: Callable[[Key], Result], keys: Iterable[Key]
) -> dict[Key, Result]:
    """Call `action` on each key concurrently and return the results by key.

    Intended for a small number of keys: each gets a thread that inherits the caller's job group and scheduler pool.
    """
    keys = list(keys)
    inherit_properties = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(max_workers=max(len(keys), 1)) as pool:
        futures = {key: pool.submit(inherit_properties(action), key) for key in keys}
        return {key: future.result() for key, future in futures.items()}
