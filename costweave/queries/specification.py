"""DuckDB reference queries used to independently validate report results."""

from importlib.resources import files
from string import Template


def load_specification_sql(package: str, name: str) -> str:
    """Load `<name>.sql` from a package, substituting each `$placeholder` from `shared_sql`."""
    shared_sql_dir = files("costweave.queries") / "shared_sql"
    template = Template((files(package) / f"{name}.sql").read_text(encoding="utf-8"))
    fragments = {
        placeholder: (shared_sql_dir / f"{placeholder}.sql")
        .read_text(encoding="utf-8")
        .strip()
        for placeholder in template.get_identifiers()
    }
    return template.substitute(fragments)


def list_reports_with_sql(package: str) -> list[str]:
    """Return the sorted names of the reports in a package that have a reference query."""
    file_names = [entry.name for entry in files(package).iterdir()]
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )
