"""DuckDB reference queries that define, independently of Spark, some jobs' output with default parameters."""

from importlib.resources import files


def statement(job_name: str) -> str:
    """Load a job's reference SQL, which queries views named after the warehouse tables."""
    return files(__name__).joinpath(f"{job_name}.sql").read_text(encoding="utf-8")
