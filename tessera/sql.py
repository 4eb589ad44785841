"""SQL statements shipped beside the jobs whose results they state, for testing the jobs."""

from __future__ import annotations

from importlib import resources


def statement(package: str, name: str) -> str:
    """Text of ``<name>.sql`` stored in ``package`` (e.g. ``tessera.plans``)."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def with_view(name: str, inner: str, outer: str) -> str:
    """``outer`` with ``inner`` available as the named common table ``name``."""
    body = "\n".join(line for line in outer.strip().splitlines() if not line.lstrip().startswith("--"))
    view = f"WITH {name} AS (\n{inner.strip().rstrip(';')}\n)"
    if body.lstrip().upper().startswith("WITH "):
        return f"{view},\n{body.lstrip()[5:]}"
    return f"{view}\n{body}"
