"""Helpers for building Spark SQL expression strings."""

Sql = str


def double(value: float) -> Sql:
    """Return a double literal; Spark would parse a bare ``1.5`` as a decimal."""
    return f"({float(value)!r}D)"


def named_struct(**fields: Sql) -> Sql:
    """Build a struct with the given fields."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def let(name: str, value: Sql, body: Sql) -> Sql:
    """Bind ``name`` to ``value`` within ``body``, evaluating ``value`` once however often it is referenced.

    Aggregating over an empty array passes the value to the finish lambda without copying it.
    """
    return f"aggregate(array(), {value}, (held, nothing) -> held, {name} -> {body})"


def clamp(value: Sql, low: Sql, high: Sql) -> Sql:
    """Clamp ``value`` to the inclusive range from ``low`` to ``high``."""
    return f"least(greatest({value}, {low}), {high})"


def quote(text: str) -> Sql:
    """Return an escaped string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def identifier(name: str) -> Sql:
    """Quote an arbitrary column name with backticks."""
    return "`" + name.replace("`", "``") + "`"
