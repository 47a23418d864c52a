"""Plain-SQL statements of what several jobs compute, used to test them.

Each ``<name>.sql`` file states one job's result as SQL over the landed
tables (``raw_trips``, ``feed_snapshots``, ``trip_deliveries``) or over
other statements named in a leading ``-- needs: a, b`` line.  The SQL is
written for DuckDB and serves as an independent check of the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def available() -> list[str]:
    """Names of all statements."""
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def _read(name: str) -> tuple[list[str], str]:
    text = (_DIR / f"{name}.sql").read_text()
    needs: list[str] = []
    for line in text.splitlines():
        if line.startswith("-- needs:"):
            needs += [n.strip() for n in line.split(":", 1)[1].split(",") if n.strip()]
    return needs, text


def statement(name: str) -> str:
    """A self-contained statement for ``name``: its dependencies become CTEs."""
    order: list[str] = []

    def visit(n: str) -> None:
        if n in order:
            return
        for dep in _read(n)[0]:
            visit(dep)
        order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{_read(n)[1].strip()}\n)" for n in order[:-1]]
    body = "\n".join(
        line for line in _read(name)[1].strip().splitlines() if not line.startswith("--")
    )
    if not ctes:
        return body
    if body.upper().startswith("WITH "):
        return "WITH " + ",\n".join(ctes) + ",\n" + body[5:]
    return "WITH " + ",\n".join(ctes) + "\n" + body
