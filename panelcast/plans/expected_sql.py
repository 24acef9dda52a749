"""SQL (DuckDB dialect) stating the expected result of several jobs.

Each ``sql/<name>.sql`` file holds one SELECT. A first line
``-- uses: a, b`` names the other files it reads as tables; ``statement``
inlines them as common table expressions, so every statement runs against
the landed tables alone.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _uses(name: str) -> list[str]:
    for line in _text(name).splitlines():
        if line.startswith("-- uses:"):
            return [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
    return []


def statement(name: str) -> str:
    """The self-contained SQL of ``name`` with its dependencies inlined."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(n):
            if dep not in order:
                visit(dep)
                if dep not in order:
                    order.append(dep)

    visit(name)
    body = "\n".join(line for line in _text(name).splitlines() if not line.startswith("--"))
    if not order:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_text(dep)}\n)" for dep in order)
    stripped = body.lstrip()
    if stripped[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{stripped[5:]}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
