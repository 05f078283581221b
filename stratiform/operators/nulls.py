"""Missing-value tokens: turning them into nulls, and counting them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratiform.functions.csv_text import NULL_TOKENS, null_if_token


def normalize_nulls(df: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Null every string value that equals a token as a whole, case-sensitively.

    Other values, and non-string columns, are unchanged. One projection: no
    shuffle, idempotent, row count unchanged.
    """
    out = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            c = null_if_token(c, tokens)
        out.append(c.alias(field.name))
    return df.select(*out)


def null_token_census(
    fields: DataFrame, column_names: Sequence[str], tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Per column and token, how many fields hold the token exactly.

    ``fields`` has an ``array<string>`` column ``fields`` (raw field values of
    one record). Only the first ``len(column_names)`` fields of a record are
    counted; fields missing from short records are not. Counts are partially
    aggregated in every task before the shuffle.
    """
    names = F.array(*[F.lit(n) for n in column_names])
    exploded = fields.select(F.posexplode("fields").alias("pos", "value")).where(
        (F.col("pos") < len(column_names)) & F.col("value").isin(list(tokens))
    )
    return (
        exploded.groupBy(F.element_at(names, F.col("pos") + 1).alias("column_name"), F.col("value").alias("token"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("column_name", "token")
    )


def census_by_position(fields: DataFrame, tokens: Sequence[str] = NULL_TOKENS, *by: str) -> DataFrame:
    """Token counts per field position (0-based), for each value of the columns ``by``."""
    return (
        fields.select(*by, F.posexplode("fields").alias("pos", "value"))
        .where(F.col("value").isin(list(tokens)))
        .groupBy(*by, "pos", F.col("value").alias("token"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
