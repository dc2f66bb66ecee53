"""The DuckDB statements kept beside the jobs (``<query>.sql``).

They read the raw tables as views named after them, with the session time
zone set to UTC. Common steps live in ``<name>.cte`` fragments, spliced in
where a statement says ``{{name}}``.
"""

from __future__ import annotations

import re
from importlib import resources

_FRAGMENT = re.compile(r"\{\{(\w+)\}\}")


def _files(suffix: str) -> dict[str, str]:
    return {
        entry.name[: -len(suffix)]: entry.read_text(encoding="utf-8")
        for entry in resources.files(__package__).iterdir()
        if entry.name.endswith(suffix)
    }


def expand(text: str) -> str:
    """Splice the ``{{name}}`` fragments into a statement."""
    fragments = _files(".cte")
    return _FRAGMENT.sub(lambda m: fragments[m.group(1)].strip(), text)


def all_sql() -> dict[str, str]:
    """Query name -> complete SQL text."""
    return {name: expand(text) for name, text in sorted(_files(".sql").items())}
