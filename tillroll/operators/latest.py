"""Latest row per key.

The winner of each key is found with one aggregate, ``max(struct(order
keys..., payload...))``, instead of a ``row_number`` window. The aggregate
runs partially on the map side, so a key holding millions of repeated rows
is reduced to one row per input partition before the shuffle; a window
would ship every row of a hot key to a single task and sort it there.

Ordering rules are stated as "greatest first": each order expression is
compared in turn, nulls lowest, and rows still tied are decided by their
other columns compared left to right as text, nulls lowest. That last
step makes the winner independent of arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ORDERED_AS_TEXT = (T.StringType, T.DateType, T.TimestampType, T.TimestampNTZType, T.BooleanType)
"""Types whose values compare as their texts do."""

_READ_FROM_TEXT = (T.IntegralType, T.DecimalType)
"""Types whose values can be read back from their texts."""


def winner_struct(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> Column:
    """A struct of all columns but the keys, whose max is the winning row; ``won_columns`` reads it.

    It holds each column once, since a merge sorts and shuffles these structs: columns
    of ``order_by`` come first, and numbers stand as the texts by which they decide a tie.
    """
    named = [o for o in order_by if isinstance(o, str) and o not in keys]
    fields = [F.col(o) if isinstance(o, str) else o.alias(f"_o{i}") for i, o in enumerate(order_by)]
    for f in df.schema.fields:
        if f.name in keys or f.name in named:
            continue
        if isinstance(f.dataType, _READ_FROM_TEXT):
            fields.append(F.col(f.name).cast("string").alias(f.name))
        elif isinstance(f.dataType, _ORDERED_AS_TEXT):
            fields.append(F.col(f.name))
        else:
            fields += [F.col(f.name).cast("string").alias(f"_t_{f.name}"), F.col(f.name)]
    return F.struct(*fields)


def won_columns(df: DataFrame, keys: Sequence[str], won: Column) -> dict[str, Column]:
    """The columns of ``df`` but the keys, read from a struct that ``winner_struct`` made of it."""
    return {f.name: won[f.name].cast(f.dataType) if isinstance(f.dataType, _READ_FROM_TEXT) else won[f.name]
            for f in df.schema.fields if f.name not in keys}


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column],
                   extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per key: the greatest by ``order_by``, then by the other columns as text.

    ``extra_aggs`` are further aggregates over all rows of the key (for
    example the first load time), computed in the same pass.
    """
    won = df.groupBy(*keys).agg(F.max(winner_struct(df, keys, order_by)).alias("_w"), *extra_aggs)
    extra_names = [c for c in won.columns if c not in (*keys, "_w")]
    return won.select(*keys, *[value.alias(c) for c, value in won_columns(df, keys, F.col("_w")).items() if c not in extra_names],
                      *extra_names)
