"""Reference queries in DuckDB SQL for the jobs' results under their default parameters.

``NAME.sql`` defines the expected result of job ``NAME`` over views named after the tables and
feeds. The queries favour clarity over performance, and the tests compare each job with its query.
A ``$part`` placeholder expands to the common table expressions in ``parts/part.sql``.
"""

from importlib.resources import files
from string import Template


def statement(name: str) -> str:
    """Return a job's reference query with its placeholders expanded."""
    template = Template(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    parts = {
        part: statement(f"parts/{part}").strip() for part in template.get_identifiers()
    }
    return template.substitute(parts)


def statements() -> dict[str, str]:
    """Return all available reference queries, keyed by job name."""
    file_names = sorted(file.name for file in files(__name__).iterdir())
    job_names = [
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    ]
    return {name: statement(name) for name in job_names}
