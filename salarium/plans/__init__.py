"""Runnable jobs: each takes a SparkSession and the folder of source tables.

Every job reads the whole source tables it needs and returns a DataFrame;
jobs that must leave tables behind write them under the session's shared
checkpoint folder (see ``salarium.session``). Reference SQL for DuckDB sits
beside the jobs as ``<job>.sql`` files; ``oracle_sql(name)`` loads one.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def _snippets() -> dict[str, str]:
    """Shared pieces of the reference SQL, stated once next to the expressions they mirror."""
    from ..functions.money import SALARY_PATTERN
    from ..functions.text import NON_ALNUM_PATTERN, TAG_PATTERN, URL_PATTERN
    return {"SALARY_RE": SALARY_PATTERN, "TAG_RE": TAG_PATTERN, "URL_RE": URL_PATTERN,
            "NON_ALNUM_RE": NON_ALNUM_PATTERN}


def _clean_sql(col: str) -> str:
    """DuckDB form of the text cleanup of ``salarium.functions.text`` on ``col``."""
    x = f"lower({col})"
    x = f"regexp_replace({x}, '{{{{TAG_RE}}}}', '', 'g')"
    x = f"regexp_replace({x}, '{{{{URL_RE}}}}', '', 'g')"
    x = f"regexp_replace({x}, '{{{{NON_ALNUM_RE}}}}', ' ', 'g')"
    x = f"replace({x}, 'quot', '')"
    x = f"regexp_replace(trim({x}, ' '), ' +', ' ', 'g')"
    return (f"array_to_string(list_filter(string_split({x}, ' '), "
            "lambda w: NOT list_contains([{{STOP_WORDS}}], w)), ' ')")


def oracle_sql(name: str) -> str:
    """DuckDB SQL stating what the job ``name`` returns, over views named after the tables."""
    text = (_HERE / "sql" / f"{name}.sql").read_text()
    text = re.sub(r"\{\{CLEAN:([\w.]+)\}\}", lambda m: _clean_sql(m.group(1)), text)
    for key, value in _snippets().items():
        text = text.replace("{{" + key + "}}", value)
    if "{{STOP_WORDS}}" in text:
        from ..functions.stopwords import default_stop_words
        words = ", ".join("'" + w.replace("'", "''") + "'" for w in default_stop_words())
        text = text.replace("{{STOP_WORDS}}", words)
    return text


def oracle_names() -> list[str]:
    return sorted(p.stem for p in (_HERE / "sql").glob("*.sql"))
