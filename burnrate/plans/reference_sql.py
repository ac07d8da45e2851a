"""Reference SQL for some jobs, for checking them against an independent engine.

Each ``<job>.sql`` beside this module states, in plain SQL over the landed
tables (registered as views under their table names), what the job of the
same name returns with its default parameters.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text of every reference query shipped with the package."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
