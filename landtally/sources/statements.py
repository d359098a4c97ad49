"""Ad hoc SQL queries over warehouse tables, with no declared output schema."""

import re
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landtally.functions import years
from landtally.sources.schemas import TABLES, TRACED_OUTLINES, SourceError
from landtally.sources.warehouse import Warehouse
from landtally.workspace import checkpoint


def run_statement(
    warehouse: Warehouse, statement: str, year: int, include_last_day: bool = False
) -> DataFrame:
    """Run a Spark SQL query and return its checkpointed result, with the schema that the query produces.

    The query can reference warehouse tables by name and use the parameters ``:year``, ``:year_start`` and
    ``:year_end`` (the year's first and last timestamps). It is wrapped in a subquery, which rules out DDL and DML
    commands. Parse and execution errors are raised as ``SourceError``.
    """
    spark = warehouse.spark
    tokens = set(re.findall(r"\w+", statement.lower()))
    referenced_tables = warehouse.present_tables(
        [table for table in (*TABLES, TRACED_OUTLINES) if table.name in tokens]
    )
    views = {
        table.name: f"{table.name}_{uuid.uuid4().hex}" for table in referenced_tables
    }
    ctes = ", ".join(f"{name} AS (TABLE {view})" for name, view in views.items())
    start, end = (
        expr(f"TIMESTAMP_NTZ '{bound}'")
        for bound in years.year_bounds(year, year, include_last_day)
    )
    query = f"{f'WITH {ctes} ' if views else ''}SELECT * FROM ({statement.rstrip().rstrip(';')}\n)"
    try:
        for table in referenced_tables:
            warehouse.table(table).createTempView(views[table.name])
        return checkpoint(
            spark.sql(query, {"year": year, "year_start": start, "year_end": end})
        )
    except (PySparkException, Py4JJavaError) as error:
        reason = (
            error.java_exception.getMessage()
            if isinstance(error, Py4JJavaError)
            else str(error)
        )
        raise SourceError(
            f"the statement failed: {reason.strip().splitlines()[0]}"
        ) from error
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)
