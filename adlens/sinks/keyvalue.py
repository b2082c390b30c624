"""Key-value sink: publish two columns to an outside store.

The caller supplies ``client_factory``, a picklable callable that opens a
client with ``set(key, value)`` and ``close()``. Each task opens one client
for its partition. Publishing the final value of each key makes retries and
reruns idempotent: a repeated write stores the same value again.
"""

from __future__ import annotations

import importlib
from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame


class KeyValueClient(Protocol):
    def set(self, key: str, value: str) -> object: ...

    def close(self) -> object: ...


def write_key_values(df: DataFrame, key: str, value: str,
                     client_factory: Callable[[], KeyValueClient]) -> None:
    """Write every (key, value) pair; one client per partition."""
    from adlens.session import ship_package

    ship_package(df.sparkSession)

    def publish(rows):
        client = client_factory()
        try:
            for row in rows:
                client.set(row[0], row[1])
        finally:
            client.close()

    df.select(key, value).foreachPartition(publish)


def client_factory(name: str) -> Callable[[], KeyValueClient]:
    """The factory that ``package.module:function`` names; the module must be importable on executors too."""
    module, _, function = name.partition(":")
    return getattr(importlib.import_module(module), function)
