"""DuckDB SQL stating what some jobs return, one file per job, used to test them.

Files starting with ``_`` are shared fragments, spliced in where a file says
``{valid_requests}`` or ``{decisions}``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_FRAGMENTS = {"valid_requests": "_valid_requests.sql", "decisions": "_decisions.sql"}


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(name: str) -> str:
    """The SQL of job ``name`` with shared fragments filled in."""
    text = (_HERE / f"{name}.sql").read_text()
    for key, file in _FRAGMENTS.items():
        marker = "{" + key + "}"
        if marker in text:
            text = text.replace(marker, _strip_comments((_HERE / file).read_text()).strip())
    return text


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
