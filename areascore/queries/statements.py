"""What the queries return, stated a second time in plain DuckDB SQL. The tests compare the two.

The statements in ``sql/`` are written for clarity, not for scale. One that builds on others names them on a line
``-- uses: first, second``. ``$name`` inserts a whole statement, so that it can be applied to other observations.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_statement_names() -> list[str]:
    """List the names of all statements."""
    return sorted(entry.name.removesuffix(".sql") for entry in _SQL_DIR.iterdir())


def load_statement(name: str) -> str:
    """Give a statement over the input tables alone, with everything that it uses put in front of it."""
    texts: dict[str, str] = {}

    def add(part: str) -> None:
        text = (_SQL_DIR / f"{part}.sql").read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", text, re.MULTILINE):
            for used in line.split(", "):
                add(used)
        texts.setdefault(
            part, re.sub(r"\$(\w+)", lambda inserted: load_statement(inserted[1]), text)
        )

    add(name)
    parts = ",\n".join(
        f"{part} AS MATERIALIZED (\n{text})" for part, text in texts.items()
    )
    return f"WITH {parts}\nSELECT * FROM {name}"
