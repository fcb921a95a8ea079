"""Plain-SQL statements of what several operators compute.

Each ``<name>.sql`` file here is one SELECT that states a table's result in
standard SQL over the raw tables (``product_catalog``, ``order_lines``,
``api_requests``) and over the other statements, named by a
``-- needs:`` header line. ``statement(name)`` resolves those names into one
``WITH`` query that an independent SQL engine can run, which the test suite
uses to check the Spark operators row by row.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _needs(text: str) -> list[str]:
    for line in text.splitlines():
        if line.startswith("-- needs:"):
            return [n.strip() for n in line[len("-- needs:") :].split(",") if n.strip()]
    return []


def available() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """One self-contained SQL query for ``name``."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _needs(_text(n)):
            if dep not in order:
                visit(dep)
        if n not in order:
            order.append(n)

    visit(name)
    parts = [f"{n} AS (\n{_text(n).strip()}\n)" for n in order[:-1]]
    body = _text(name).strip()
    if not parts:
        return body
    return "WITH " + ",\n".join(parts) + "\nSELECT * FROM (\n" + body + "\n) result"
