"""Landed API pages: which pages count, and their records as raw text.

A collection run requests pages 1, 2, ... until a page fails or comes back
empty.  Landed pages are judged the same way after the fact: pages 1..k are
kept when each exists, has status 200, a body that parses as a JSON object
and a non-empty ``results`` array, and page k+1 is absent or fails.  Later
pages are dropped even if good.

The walk is decided from narrow rows: every page is judged where it is read, and
one aggregate by page and one by run find where each run stops.  Only the kept
pages' bodies are shuffled, by run and page, to count repeated rows once; a run
with a large share of all pages is spread over many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carteira.functions.json import STRICT_JSON, is_json_object, number_text
from carteira.schemas import API_FIELDS, PAGE_ITEM

# A JSON number, as the JSON grammar defines it.
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
# An API field whose value is a bare number; quoting it keeps the literal text,
# and the mark tells it from text the API sent.
_NUMBER_MARK = "\x01"
_NUMERIC_FIELD = (r'("(?:' + "|".join(API_FIELDS) + r')"\s*:\s*)(' + _JSON_NUMBER
                  + r')(?=\s*[,}\]])')

STOP_REASONS = ("error_status", "unparseable", "end")


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Identical landed page rows (same run and page number) count once."""
    return pages.dropDuplicates(["run_id", "page_number"])


def _results(body: Column | str) -> Column:
    return F.from_json(body, "results array<string>", STRICT_JSON)["results"]


def marked_results(body: str = "body") -> Column:
    """The ``results`` array of a page body, each element as JSON text in which
    the API fields' numbers are marked; NULL if it is absent or no array."""
    quoted = F.regexp_replace(F.col(body), _NUMERIC_FIELD, r'$1"\\u0001$2"')
    return _results(quoted)


def api_fields(element: str) -> list[Column]:
    """The API fields of one element (see :func:`marked_results`) as text.

    Strings stay as sent, numbers take the form of
    :func:`carteira.functions.json.number_text`, objects and arrays are compact
    JSON.  All are NULL for an element that is no object.
    """
    item = F.from_json(element, PAGE_ITEM, STRICT_JSON)
    return [_as_sent(item[f]).alias(f) for f in API_FIELDS]


def _as_sent(text: Column) -> Column:
    return (F.when(text.startswith(_NUMBER_MARK), number_text(F.substring(text, 2, 1 << 30)))
            .when(text.rlike(r"^[\[{]"), F.regexp_replace(text, r'"\\u0001([^"]*)"', "$1")).otherwise(text))


def page_codes() -> Column:
    """The distinct ``cod`` texts of a page's records (see :func:`api_fields`)."""
    # In two steps, so that each record is parsed once.
    sent = F.transform(marked_results(), lambda e: F.from_json(e, PAGE_ITEM, STRICT_JSON)["cod"])
    return F.array_distinct(F.transform(sent, _as_sent))


def judge_pages(pages: DataFrame, **more: Column) -> DataFrame:
    """Every distinct landed page without its body: ``n_results``, the ``fault``
    that would stop a walk there, and ``more`` columns made from the page."""
    judged = pages.select("run_id", "index_code", "run_date", "page_number", "status",
                          is_json_object("body").alias("_is_object"), F.size(_results("body")).alias("_size"),
                          *[column.alias(name) for name, column in more.items()])
    fault = (F.when(F.col("status") != 200, F.lit("error_status"))
             .when(~F.col("_is_object"), F.lit("unparseable"))
             .when(F.coalesce("_size", F.lit(-1)) <= 0, F.lit("end")))
    n_results = F.when(F.col("_is_object") & (F.col("_size") >= 0), F.col("_size"))
    return distinct_pages(judged.select("run_id", "index_code", "run_date", "page_number", "status",
                                        n_results.cast("int").alias("n_results"), fault.alias("fault"), *more))


def stop_pages(judged: DataFrame) -> DataFrame:
    """(run_id, stop_page): the first page from 1 on that is absent or faulty."""
    def seen(number: Column, landed: bool, bad: Column) -> Column:
        return F.struct(number.alias("page"), F.lit(landed).alias("landed"), bad.alias("bad"))

    # A page vouches for itself; it and the start ask for the next one.
    p, fine = F.col("page_number"), F.lit(False)
    asked = F.explode(F.array(seen(p, True, F.col("fault").isNotNull()), seen(p + 1, False, fine),
                              seen(F.lit(1), False, fine))).alias("s")
    pages = (judged.select("run_id", asked).where("s.page >= 1").groupBy("run_id", F.col("s.page").alias("page"))
             .agg(F.bool_or("s.landed").alias("landed"), F.bool_or("s.bad").alias("bad")))
    return pages.where("bad or not landed").groupBy("run_id").agg(F.min("page").alias("stop_page"))


def classify_pages(pages: DataFrame) -> DataFrame:
    """Every distinct landed page with ``kept``, ``reason`` and ``n_results``,
    plus the run's ``stop_page``.

    reason is 'kept'; for the page that stops the walk 'error_status',
    'unparseable' or 'end'; 'after_stop' for later pages and for every page
    beyond an absent page number.
    """
    return walk_pages(judge_pages(pages))


def walk_pages(judged: DataFrame) -> DataFrame:
    """:func:`classify_pages` for pages that :func:`judge_pages` has judged."""
    p = F.col("page_number")
    reason = (F.when((p >= 1) & (p < F.col("stop_page")), F.lit("kept"))
              .when(p == F.col("stop_page"), F.col("fault"))
              .otherwise(F.lit("after_stop")))
    return (judged.join(stop_pages(judged), "run_id").withColumn("reason", reason)
            .withColumn("kept", F.col("reason") == "kept").drop("fault"))


def leading_pages(pages: DataFrame) -> DataFrame:
    """One row per (run_id, page_number): status, kept, reason, n_results."""
    return classify_pages(pages).select(
        "run_id", "page_number", "status", "kept", "reason", "n_results")


def flatten_pages(pages: DataFrame) -> DataFrame:
    """One row per element of ``results`` of every kept page.

    Columns: run_id, index_code, run_date, page_number, position (0-based)
    and the API fields cod, asset, type, theoricalQty, part as text (see
    :func:`api_fields`; null or absent fields are NULL).
    """
    place = ["run_id", "index_code", "run_date", "page_number"]
    kept = pages.select(*place, "body").join(stop_pages(judge_pages(pages)), "run_id").where(
        (F.col("page_number") >= 1) & (F.col("page_number") < F.col("stop_page")))
    elements = distinct_pages(kept).select(*place, F.posexplode(marked_results()).alias("position", "_element"))
    return elements.select(*place, F.col("position").cast("int").alias("position"), *api_fields("_element"))
