"""Load the DuckDB reference queries that job results are tested against.

The queries live in each package's `sql` folder and favour clarity over performance. A `{name}` or
`{name(a, b)}` placeholder inlines another query, substituting the arguments for `$1` and `$2`.
"""

import re
from pathlib import Path

_PLACEHOLDER = re.compile(r"\{([a-z_][a-z_0-9]*)(?:\(([^()]*)\))?\}")


def load_statement(name: str) -> str:
    """Load `<name>.sql` with all placeholders expanded."""
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return expand_placeholders(path.read_text(encoding="utf-8"))


def expand_placeholders(sql: str) -> str:
    """Replace each placeholder in `sql` with the statement it references."""

    def expand_match(placeholder: re.Match[str]) -> str:
        statement = load_statement(placeholder[1])
        for position, argument in enumerate((placeholder[2] or "").split(","), start=1):
            statement = statement.replace(f"${position}", argument.strip())
        return f"(\n{statement})"

    return _PLACEHOLDER.sub(expand_match, sql)
