"""Table-level cleaning of flattened records.

Each job takes a DataFrame and column names and applies the expressions of
:mod:`carteira.functions.cleaning`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.functions.cleaning import (
    clean_text, is_blank, parse_quantity, parse_quantity_or_null,
    parse_weight, parse_weight_or_null,
)

RECORD_KEYS = ("run_id", "page_number", "position")


def normalize_text(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Replace ``{output: input}`` text columns by their cleaned form."""
    return df.withColumns({out: clean_text(src) for out, src in cols.items()})


def normalize_integers(df: DataFrame, cols: dict[str, str], default: int | None = 0) -> DataFrame:
    """Parse Brazilian-format integers (``7.000.000.001``) into int64."""
    return df.withColumns({out: parse_quantity(src, default) for out, src in cols.items()})


def normalize_percentages(df: DataFrame, cols: dict[str, str], strip_percent: bool = True,
                          default: float | None = 0.0) -> DataFrame:
    """Parse Brazilian-format decimals (``0,553``) into doubles."""
    return df.withColumns(
        {out: parse_weight(src, strip_percent, default) for out, src in cols.items()})


def parse_failures(flat: DataFrame, keys=RECORD_KEYS, strip_percent: bool = True) -> DataFrame:
    """Every non-blank quantity or weight text that did not parse.

    One row per (keys..., field, raw_value); NULL and blank texts are not
    failures, nor is a text that parses to zero.
    """
    checks = F.array(
        F.struct(F.lit("theoricalQty").alias("field"), F.col("theoricalQty").alias("raw_value"),
                 parse_quantity_or_null("theoricalQty").isNull().alias("failed")),
        F.struct(F.lit("part").alias("field"), F.col("part").alias("raw_value"),
                 parse_weight_or_null("part", strip_percent).isNull().alias("failed")),
    )
    return (flat.select(*keys, F.explode(checks).alias("c"))
            .where(F.col("c.failed") & ~is_blank(F.col("c.raw_value")))
            .select(*keys, "c.field", "c.raw_value"))
