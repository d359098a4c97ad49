"""Validate a job's output against the pure-Python reference implementation or property check of the same name."""

from collections.abc import Callable
from types import ModuleType

from tests.support import expected_analyses, expected_reports, guarantees
from tests.support.compare import assert_same_rows
from tests.support.tables import Tables


def _get_module_definitions(module: ModuleType) -> dict[str, Callable]:
    return {
        name: member
        for name, member in vars(module).items()
        if getattr(member, "__module__", None) == module.__name__
    }


_EXPECTED_ROWS = _get_module_definitions(expected_reports) | _get_module_definitions(
    expected_analyses
)
_PROPERTY_CHECKS = _get_module_definitions(guarantees)


def assert_job_output(job_name: str, rows: list, tables: Tables) -> None:
    if job_name in _PROPERTY_CHECKS:
        _PROPERTY_CHECKS[job_name](rows, tables)
    else:
        assert_same_rows(rows, _EXPECTED_ROWS[job_name](tables))
