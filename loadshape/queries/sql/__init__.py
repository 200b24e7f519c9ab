"""What the queries return, stated once more as plain DuckDB SQL over the same tables. The tests compare the two.

Each file is one SELECT, written for clarity and not for scale. A first line ``-- uses: a, b`` names the other files
that it reads as tables.
"""

from importlib import resources

_DEPENDENCY_PREFIX = "-- uses:"


def _collect_dependencies(name: str, selects: dict[str, str]) -> dict[str, str]:
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    if text.startswith(_DEPENDENCY_PREFIX):
        for used in text.splitlines()[0].removeprefix(_DEPENDENCY_PREFIX).split(","):
            _collect_dependencies(used.strip(), selects)
    selects.setdefault(name, text)
    return selects


def build_statement(name: str) -> str:
    """The named SELECT, with all that it uses, as one statement."""
    tables = ",\n".join(
        f"{table} AS (\n{select})"
        for table, select in _collect_dependencies(name, {}).items()
    )
    return f"WITH {tables}\nSELECT * FROM {name}"
