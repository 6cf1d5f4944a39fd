"""Reference implementations of the queries in plain DuckDB SQL, used by tests to verify results.

Each `sql/NAME.sql` file next to the code contains one SELECT over the input tables. It can reference another
file's result as a table with the `${OTHER}` placeholder.
"""

import re
from pathlib import Path

_FILE_REFERENCE_PATTERN = re.compile(r"\$\{(\w+)\}")


def load(*extra_folders: Path) -> dict[str, str]:
    """Load all queries by name, with references inlined. Files in `extra_folders` may reference library queries."""
    folders = [*Path(__file__).parent.glob("*/sql"), *extra_folders]
    templates = {
        file.stem: file.read_text(encoding="utf-8")
        for folder in folders
        for file in folder.glob("*.sql")
    }

    def expand_references(name: str) -> str:
        return _FILE_REFERENCE_PATTERN.sub(
            lambda match: f"(\n{expand_references(match[1])})", templates[name]
        )

    return {name: expand_references(name) for name in sorted(templates)}
