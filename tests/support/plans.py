"""Helpers for inspecting physical plans and their runtime metrics. Adaptive query execution must be disabled."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def _walk_operators(node) -> Iterator:
    yield node
    for index in range(node.children().size()):
        yield from _walk_operators(node.children().apply(index))


def get_formatted_plan(df: DataFrame) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute the plan and count the records written by shuffles whose schema includes ``column``."""
    fresh_df = df.select("*")
    fresh_df.collect()
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in _walk_operators(fresh_df._jdf.queryExecution().executedPlan())
        if node.nodeName() == "Exchange" and column in node.schema().fieldNames()
    )
