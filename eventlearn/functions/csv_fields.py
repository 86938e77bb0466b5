"""Strict RFC 4180 record parsing. Spark's CSV parser repairs stray quotes instead of reporting them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlearn.functions.values import prevent_pushdown, is_full_match

# Possessive quantifiers prevent a stack overflow in Java's regex engine on very long lines.
QUOTED_TEXT = r'(?:[^"]++|"")*+'
FIELD = rf'(?:"{QUOTED_TEXT}"|[^",]*+)'


def _unquote_field(position: int) -> Column:
    field = f"get(_fields, {position})"
    inner = f"substring({field}, 2, length({field}) - 2)"
    return F.expr(
        f"""IF(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""
    )


def with_csv_fields(df: DataFrame, text_col: str, n_fields: int) -> DataFrame:
    """Parse a text column into unquoted ``_fields``; null unless it is a valid record with exactly ``n_fields``."""
    text = F.col(text_col)
    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(f",({FIELD})"))
    is_valid = is_full_match(text, ",".join([FIELD] * n_fields))
    fields = F.when(~text.contains('"'), F.split(text, ",")).when(is_valid, raw_fields)
    unquoted = F.when(
        F.size("_fields") == n_fields, F.array(*map(_unquote_field, range(n_fields)))
    )
    return df.withColumn("_fields", prevent_pushdown(fields)).withColumn(
        "_fields", prevent_pushdown(unquoted)
    )
