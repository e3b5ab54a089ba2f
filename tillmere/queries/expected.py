"""DuckDB reference queries that define each query's expected result independently of the Spark code.

Each query reads the extract's tables through views of the same names. It may also reference the
relations in `sql/shared/`, which are prepended as common table expressions (CTEs).
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def list_queries_with_sql() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return sorted(file.stem for file in _SQL_DIR.glob("*.sql"))


def load_expected_sql(name: str) -> str:
    """Return a query's reference SQL as a self-contained SELECT, with its shared CTEs prepended."""
    shared_sql = {
        file.stem: file.read_text(encoding="utf-8")
        for file in (_SQL_DIR / "shared").glob("*.sql")
    }
    dependencies: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for relation in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if relation in shared_sql and relation not in dependencies:
                resolve_dependencies(shared_sql[relation])
                dependencies[relation] = shared_sql[relation]

    statement = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    resolve_dependencies(statement)
    ctes = (
        f"{relation} AS (\n{sql})"
        for relation, sql in {**dependencies, "result": statement}.items()
    )
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM result"
