"""Nested loops over the arrays within a row, for work that is too expensive for higher-order functions.

Spark interprets lambda functions but generates code for generators, so iterating over all pairs from two
arrays is about ten times faster as two chained ``inline`` calls that feed a filter or an aggregate.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from landtally.functions.sql import Sql


@dataclass(frozen=True)
class Loop:
    """A DataFrame with loop variables that expressions reference as ``name.field``.

    A variable is stored as one flat ``name_field`` column per field rather than as a struct. That
    keeps it in local variables of the generated code, and it avoids Catalyst's nested column
    pruning, which loses track of columns across chained generators.
    """

    rows: DataFrame
    variables: tuple[str, ...] = ()

    def _flat(self, expression: Sql) -> Sql:
        if not self.variables:
            return expression
        return re.sub(rf"(?<![\w.])({'|'.join(self.variables)})\.", r"\1_", expression)

    def unpack(self, name: str, fields: Sequence[str]) -> "Loop":
        """Flatten the struct column ``name`` into a loop variable."""
        columns = [f"{name}.{field} AS {name}_{field}" for field in fields]
        return Loop(
            self.rows.selectExpr(f"* EXCEPT ({name})", *columns),
            (*self.variables, name),
        )

    def each(self, name: str, array_expr: Sql, fields: Sequence[str]) -> "Loop":
        """Explode an array of structs with the given ``fields`` into the loop variable ``name``."""
        columns = ", ".join(f"{name}_{field}" for field in fields)
        return Loop(
            self.rows.selectExpr(
                "*", f"inline({self._flat(array_expr)}) AS ({columns})"
            ),
            (*self.variables, name),
        )

    def count(self, name: str, array_expr: Sql) -> "Loop":
        """Explode an array of numbers into the regular column ``name``."""
        return Loop(
            self.rows.selectExpr("*", f"explode({self._flat(array_expr)}) AS {name}"),
            self.variables,
        )

    def let(self, name: str, struct_expr: Sql, fields: Sequence[str]) -> "Loop":
        """Evaluate a struct once per row and bind it to the loop variable ``name``."""
        return self.each(name, f"array({struct_expr})", fields)

    def where(self, condition: Sql) -> "Loop":
        return Loop(self.rows.where(self._flat(condition)), self.variables)

    def select(self, *columns: str, **expressions: Sql) -> DataFrame:
        """End the loop and return a DataFrame with one row per iteration."""
        return self.rows.selectExpr(
            *columns,
            *(f"{self._flat(expr)} AS {name}" for name, expr in expressions.items()),
        )
