"""Order-independent comparison of actual and expected rows, with floating-point tolerance."""

import math
from collections.abc import Iterable
from fractions import Fraction


class RoundedMeasure(float):
    """A measure rounded half up to two decimals. Near-ties are flagged because they may round either way."""

    def __new__(cls, measure: Fraction | float):
        hundredths = Fraction(measure) * 100
        rounded = super().__new__(
            cls,
            math.copysign(
                math.floor(abs(hundredths) + Fraction(1, 2)) / 100, hundredths
            ),
        )
        rounded.is_tie = abs(hundredths % 1 - Fraction(1, 2)) < 1e-5
        return rounded


def same_value(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float | Fraction):
        tolerance = 0.0101 if getattr(expected, "is_tie", False) else 1e-7
        return (
            math.isclose(actual, expected, rel_tol=1e-11, abs_tol=tolerance)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return actual == expected


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    float_indices = {
        i for row in actual for i, value in enumerate(row) if isinstance(value, float)
    }

    def row_key(row: tuple) -> str:
        return repr([value for i, value in enumerate(row) if i not in float_indices])

    unmatched_by_key, unexpected = {}, []
    for row in expected:
        unmatched_by_key.setdefault(row_key(row), []).append(row)
    for row in actual:
        candidates = unmatched_by_key.get(row_key(row), [])
        match_index = next(
            (
                i
                for i, candidate in enumerate(candidates)
                if all(map(same_value, row, candidate))
            ),
            None,
        )
        unexpected.append(row) if match_index is None else candidates.pop(match_index)
    missing = [row for rows in unmatched_by_key.values() for row in rows]
    assert not unexpected and not missing, (
        f"{len(unexpected)} of {len(actual)} rows unexpected, such as {sorted(unexpected, key=row_key)[:3]}; "
        f"{len(missing)} missing, such as {sorted(missing, key=row_key)[:3]}"
    )
