"""Single-node reference SQL that defines each job's expected output.

A package's ``sql`` directory holds one DuckDB statement per job, named after it. The statements ignore
scale and share no code with the jobs, so they serve as documentation and as an independent check.
"""

from importlib.resources import files

_PACKAGES = ("plans", "reports", "streaming")


def load_sql_definitions() -> dict[str, str]:
    """Load the SQL statements by job name. Each needs only the input tables, registered as views of the same name."""
    root = files("cellmeter")
    shared_views = root.joinpath("shared_views.sql").read_text(encoding="utf-8")
    return {
        file.name.removesuffix(
            ".sql"
        ): f"{shared_views}SELECT * FROM (\n{file.read_text(encoding='utf-8')})"
        for package in _PACKAGES
        for file in root.joinpath(package, "sql").iterdir()
    }
