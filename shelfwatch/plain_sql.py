"""Reference DuckDB implementations of the queries, stored in each package's `sql` folder.

They run over the input tables as views and are not tuned for scale. The tests compare the jobs'
output against their results.
"""

from importlib.resources import files


def plain_sql() -> dict[str, str]:
    """Return the reference SQL by query name, for the queries that can be expressed in SQL."""
    sql_dirs = (package / "sql" for package in files("shelfwatch").iterdir())
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }
