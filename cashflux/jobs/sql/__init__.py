"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

A file may include another one's text as a common table expression with
``{{name}}``.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _body(name: str) -> str:
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip()


def load(name: str) -> str:
    """The SQL of ``name`` with its includes expanded."""
    return _INCLUDE.sub(lambda m: load(m.group(1)), _body(name))


def names() -> list[str]:
    """Queries with reference SQL; files starting with ``_`` are shared fragments."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))
