"""SQL statements of what some jobs return, for comparison in tests.

Each file is plain SQL over the tables registered as views under their
names; it is written independently of the Spark code (for the fan-out
summary it is the literal four-table join), so agreement is evidence that
the Spark plan is right.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
