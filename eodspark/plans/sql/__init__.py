"""DuckDB statements that state what some jobs compute, written
independently of the Spark code, for tests.

A file may begin with ``-- uses: a, b``: the named statements are then
provided to it as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def _order(name: str, seen: list[str]) -> None:
    for dep in _uses(_text(name)):
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


def statement(name: str) -> str:
    """The statement for ``name`` with everything it uses inlined."""
    deps: list[str] = []
    _order(name, deps)
    body = _text(name).strip().rstrip(";")
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_text(d).strip().rstrip(';')}\n)" for d in deps)
    if body.lstrip().upper().startswith("WITH") or "\nWITH " in body.split("SELECT", 1)[0]:
        # The body has its own WITH clause: nest it as a subquery.
        return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
    return f"WITH {ctes}\n{body}"


def statements() -> dict[str, str]:
    return {p.stem: statement(p.stem) for p in sorted(_HERE.glob("*.sql"))}
