"""DuckDB reference SQL for the jobs that SQL can state exactly.

Each ``<name>.sql`` file beside the plan and streaming modules restates one job in DuckDB
SQL over the landing tables registered as views under their own names. The
tests run both and compare. A file whose first line is ``-- over the star``
is appended to the star definition in ``star_tables.sql`` and may use its
CTEs; one whose first line is ``-- after <helper>`` is appended to the CTEs
of ``<helper>.sql``.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
FOLDERS = [HERE, HERE.parent / "streaming"]
HELPERS = {"star_tables", "merge_split", "launch_records_extended"}
STAR_MARKER = "-- over the star"
AFTER_MARKER = "-- after "


def _file(name: str) -> Path:
    for folder in FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path
    raise KeyError(f"no reference SQL for {name!r}")


def available() -> list[str]:
    return sorted(p.stem for folder in FOLDERS for p in folder.glob("*.sql")
                  if p.stem not in HELPERS)


def _without_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.startswith("--"))


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for job ``name``."""
    text = _file(name).read_text()
    lines = text.splitlines()
    first = lines[0].strip() if lines else ""
    if first == STAR_MARKER:
        helper = "star_tables"
    elif first.startswith(AFTER_MARKER):
        helper = first[len(AFTER_MARKER):].strip()
    else:
        return text
    body = "\n".join(lines[1:]).lstrip()
    prefix = _without_comments(reference_sql(helper)).rstrip()
    return prefix + "\n" + body
