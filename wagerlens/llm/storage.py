"""Intermediate tables in the shared checkpoint folder, which cut lineage and survive lost executors."""

from __future__ import annotations

from wagerlens.session import shuffle_partitions, stored

__all__ = ["shuffle_partitions", "stored"]
