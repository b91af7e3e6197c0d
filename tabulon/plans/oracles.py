"""Reference SQL (DuckDB dialect) stating what a job returns, kept beside the jobs.

Each ``.sql`` file in this folder is named after the job whose result it
states, over tables registered as views under their own names. The token
``__extract__`` stands for the one-row-per-parcel housing extract and is
replaced by its own reference query. The test suite runs each job and its SQL
and compares the results as multisets.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_EXTRACT = "__extract__"
# Jobs whose result is stated by another job's SQL.
SAME_AS = {"cached_source": "acquire_latest_enriched"}


def _text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def oracle_names() -> list[str]:
    return sorted([p.stem for p in _HERE.glob("*.sql")] + list(SAME_AS))


def oracle_sql(name: str) -> str:
    sql = _text(SAME_AS.get(name, name))
    if _EXTRACT in sql:
        extract = "\n".join(line for line in _text("acquire_latest_enriched").splitlines() if not line.startswith("--"))
        sql = sql.replace(_EXTRACT, f"({extract})")
    return sql


def all_oracles() -> dict[str, str]:
    return {name: oracle_sql(name) for name in oracle_names()}
