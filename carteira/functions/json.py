"""JSON text expressions: strict validity, numbers as a collector writes them."""

from pyspark.sql import Column
from pyspark.sql import functions as F


#: JSON as its grammar defines it, without the extensions Spark accepts.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(c: str) -> Column:
    """Whether the text is exactly one JSON object; NULL text is not.

    Keys may repeat.  Spark's JSON functions accept text after the object: in an
    array with one more element, such text gives another number of elements.
    """
    listed = F.from_json(F.concat(F.lit("["), F.col(c), F.lit(",0]")), "array<string>", STRICT_JSON)
    return F.coalesce(F.col(c).rlike(r"^[ \t\n\r]*\{") & (F.size(listed) == 2), F.lit(False))


def number_text(literal: Column) -> Column:
    """A JSON number's text: whole numbers as written, others as the shortest
    decimal of the 64-bit float, in exponent form from 1e16 up and below 1e-4, and
    as ``inf`` beyond its range."""
    value = literal.cast("double")
    text = value.cast("string")
    size = F.abs(value)
    plain = F.regexp_replace(text.try_cast("decimal(38,20)").cast("string"), "0+$", "")
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    power = F.regexp_extract(text, "E(-?[0-9]+)$", 1)
    sign = F.when(power.startswith("-"), F.lit("-")).otherwise(F.lit("+"))
    digits = F.replace(power, F.lit("-"), F.lit(""))
    scientific = F.concat(F.regexp_replace(F.regexp_extract(text, "^(.*)E", 1), r"\.0$", ""), F.lit("e"), sign,
                          F.when(F.length(digits) < 2, F.concat(F.lit("0"), digits)).otherwise(digits))
    return (F.when(~literal.rlike("[.eE]"), literal)
            .when(size == float("inf"), F.when(value > 0, F.lit("inf")).otherwise(F.lit("-inf")))
            .when((size == 0) | ((size >= 1e-4) & (size < 1e16)), plain)
            .otherwise(scientific))
