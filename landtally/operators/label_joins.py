"""Strategies for the reports' joins on ``map_label``, for unbucketed tables and for tables bucketed by label."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from landtally.functions.sql import Sql
from landtally.operators.bloom import SelectiveLookup
from landtally.operators.skew import pair_join_where_either, lookup_join

_LABEL_KEYS = ["map_label"]


class ShuffleLabelJoins:
    """Skew-tolerant shuffle joins, where any label may be a hot key."""

    def lookup(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join narrow rows to a ``lookup_df`` with few rows per label."""
        return lookup_join(df, lookup_df, _LABEL_KEYS, how)

    def selecting(self, lookup_df: DataFrame) -> Callable[..., DataFrame]:
        """Return a function like ``SelectiveLookup.join``, for rows that carry geometry and mostly have no match."""
        return SelectiveLookup(lookup_df, _LABEL_KEYS).join

    def either(
        self,
        left: DataFrame,
        right: DataFrame,
        left_condition: Sql,
        right_condition: Sql,
    ) -> DataFrame:
        """Join on label, keeping the pairs that satisfy ``left_condition`` or ``right_condition``."""
        return pair_join_where_either(
            left, right, _LABEL_KEYS, left_condition, right_condition
        )


@dataclass(frozen=True)
class BucketedLabelJoins(ShuffleLabelJoins):
    """The same joins for identically bucketed tables without hot keys. The bucketed tables are never shuffled."""

    buckets: int

    def lookup(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        # Spark skips this repartition if the lookup is still bucketed. If it is not, Spark would otherwise shuffle df.
        return df.join(
            lookup_df.repartition(self.buckets, *_LABEL_KEYS).hint("merge"),
            _LABEL_KEYS,
            how,
        )

    def selecting(self, lookup_df: DataFrame) -> Callable[..., DataFrame]:
        return lambda df, or_else=None: self.lookup(
            df, lookup_df, "left" if or_else else "inner"
        )

    def either(
        self,
        left: DataFrame,
        right: DataFrame,
        left_condition: Sql,
        right_condition: Sql,
    ) -> DataFrame:
        left_matches = left.where(left_condition).join(right.hint("merge"), _LABEL_KEYS)
        right_only_matches = left.where(f"({left_condition}) IS NOT TRUE").join(
            right.where(right_condition).hint("merge"), _LABEL_KEYS
        )
        return left_matches.unionByName(right_only_matches)


SHUFFLE_JOINS = ShuffleLabelJoins()
