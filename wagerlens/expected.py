"""DuckDB SQL, shipped beside the code of each query, stating its expected result.

Each ``<query>.sql`` file states, over views named as the betting tables, what
the query of that name returns with its default reporting parameters. The
tests compare the Spark result with it.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGES = ("operators", "plans", "sources", "streaming")


def expected_sql(name: str) -> str:
    """The expected-result SQL of query ``name``."""
    root = Path(__file__).parent
    for pkg in _PACKAGES:
        path = root / pkg / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(f"no expected-result SQL for {name}")


def available() -> list[str]:
    root = Path(__file__).parent
    return sorted(p.stem for pkg in _PACKAGES for p in (root / pkg).glob("*.sql"))
