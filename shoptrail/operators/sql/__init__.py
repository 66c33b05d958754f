"""Reference SQL for the reports, used to test the Spark jobs against a second engine.

Each ``<name>.sql`` file beside this module states what one job returns in
plain SQL over the raw tables (``page_views``, ``purchases``, ...).  A file
may build on other files; it lists them on a ``-- uses:`` line, and
:func:`reference_sql` inlines them as common table expressions.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            return [u.strip() for u in line.split(":", 1)[1].split(",") if u.strip()]
    return []


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )


def reference_sql(name: str) -> str:
    """One standalone statement computing ``name``, with its dependencies inlined."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(_text(n)):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    if not order:
        return _text(name)
    ctes = ",\n".join(f"{d} AS (\n{_text(d)}\n)" for d in order)
    return f"WITH {ctes},\n_result AS (\n{_text(name)}\n)\nSELECT * FROM _result"
