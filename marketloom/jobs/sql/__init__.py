"""DuckDB statements stating what each job returns, used to test the jobs.

Each ``<job>.sql`` reads the input tables as views under their own names.
A first line ``-- with: a, b`` prepends the shared parts ``a.sql`` and
``b.sql`` in that order: a ``*_source`` part opens the ``WITH`` clause and
each ``*_prelude`` part continues it with more common table expressions.
"""

from __future__ import annotations

from importlib import resources

SHARED_SUFFIXES = ("_prelude", "_source")


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def statement(name: str) -> str:
    text = _text(name)
    first, _, rest = text.partition("\n")
    if not first.startswith("-- with:"):
        return text
    parts = [_text(p.strip()).rstrip() for p in first.split(":", 1)[1].split(",")]
    return "\n".join([*parts, rest])


def available() -> list[str]:
    names = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if not n.endswith(SHARED_SUFFIXES))
