"""Reference SQL definitions of the queries, in DuckDB's dialect, which the tests compare with the Spark jobs.

Each package stores them in its ``sql`` directory, one file per result. A file declares its dependencies on
its first line, in the form ``-- uses: parsed_orders, fact_sales``.
"""

from pathlib import Path

USES_DIRECTIVE = "-- uses:"


class SqlDefinitions:
    """Registry of the SQL files in this library and the packages under ``extra_roots``, keyed by result name."""

    def __init__(self, *extra_roots: Path):
        roots = (Path(__file__).parent, *extra_roots)
        self._files = {
            path.stem: path for root in roots for path in root.glob("*/sql/*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def __getitem__(self, name: str) -> str:
        """Return a self-contained SQL statement over the source tables, with dependencies inlined as CTEs."""
        ctes = ",\n".join(
            f"{cte_name} AS (\n{sql})"
            for cte_name, sql in self._with_dependencies(name).items()
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _with_dependencies(self, name: str) -> dict[str, str]:
        sql = self._files[name].read_text(encoding="utf-8")
        ctes = {}
        if sql.startswith(USES_DIRECTIVE):
            for dependency in (
                sql.splitlines()[0].removeprefix(USES_DIRECTIVE).split(",")
            ):
                ctes |= self._with_dependencies(dependency.strip())
        return ctes | {name: sql}
