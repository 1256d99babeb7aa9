"""Declared schemas for every table the jobs read or write.

Types are declared at every boundary instead of being inferred, so that a
drifting file fails loudly and partition values such as ticker ``007`` stay
strings.
"""

from pyspark.sql import types as T

INDEX_REGISTRY = T.StructType([
    T.StructField("index_code", T.StringType()),
    T.StructField("index_name", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("page_size", T.IntegerType()),
    T.StructField("listed_since", T.DateType()),
    T.StructField("delisted_on", T.DateType()),
])

PORTFOLIO_PAGES = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("index_code", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("page_number", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

CONSTITUENT_ROWS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("file_modified_at", T.TimestampType()),
    T.StructField("index_code", T.StringType()),
    T.StructField("anomesdia", T.DateType()),
    T.StructField("codigo", T.StringType()),
    T.StructField("acao", T.StringType()),
    T.StructField("tipo", T.StringType()),
    T.StructField("qtde_teorica", T.LongType()),
    T.StructField("part_pct", T.DoubleType()),
])

RAW_OBJECTS = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("bucket", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("last_modified", T.TimestampType()),
    T.StructField("etag", T.StringType()),
])

ARRIVAL_EVENTS = T.StructType([
    T.StructField("event_seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

CONSTITUENT_PRICES = T.StructType([
    T.StructField("price_id", T.LongType()),
    T.StructField("index_code", T.StringType()),
    T.StructField("codigo", T.StringType()),
    T.StructField("price_day", T.DateType()),
    T.StructField("close_price", T.DoubleType()),
])

TABLE_SCHEMAS = {
    "index_registry": INDEX_REGISTRY,
    "portfolio_pages": PORTFOLIO_PAGES,
    "constituent_rows": CONSTITUENT_ROWS,
    "raw_objects": RAW_OBJECTS,
    "arrival_events": ARRIVAL_EVENTS,
    "constituent_prices": CONSTITUENT_PRICES,
}

# One element of a page's ``results`` array.  Every leaf is read as text so
# that numbers keep the form the API sent; cleaning types them later.
API_FIELDS = ("cod", "asset", "type", "theoricalQty", "part")
PAGE_ITEM = T.StructType([T.StructField(f, T.StringType()) for f in API_FIELDS])

# Object-created notification, reduced to the fields the jobs read.
NOTIFICATION = T.StructType([
    T.StructField("Records", T.ArrayType(T.StructType([
        T.StructField("s3", T.StructType([
            T.StructField("bucket", T.StructType([T.StructField("name", T.StringType())])),
            T.StructField("object", T.StructType([T.StructField("key", T.StringType())])),
        ])),
    ]))),
])

# A cleaned record of one collection run (the raw store's row form).
INGESTED_RECORD = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("index_code", T.StringType()),
    T.StructField("anomesdia", T.DateType()),
    T.StructField("codigo", T.StringType()),
    T.StructField("acao", T.StringType()),
    T.StructField("tipo", T.StringType()),
    T.StructField("qtde_teorica", T.LongType()),
    T.StructField("part_pct", T.DoubleType()),
    T.StructField("page_number", T.IntegerType()),
    T.StructField("position", T.IntegerType()),
])

# A stored collection run, as the manifest of the run store lists it.
RUN_MANIFEST = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("index_code", T.StringType()),
    T.StructField("anomesdia", T.DateType()),
    T.StructField("n_records", T.LongType()),
    T.StructField("last_fetched_at", T.TimestampType()),
    T.StructField("stored_at", T.TimestampType()),
])

REFINED = T.StructType([
    T.StructField("index_code", T.StringType()),
    T.StructField("anomesdia", T.DateType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("acao", T.StringType()),
    T.StructField("tipo", T.StringType()),
    T.StructField("n_acoes_teoricas", T.LongType()),
    T.StructField("part_pct", T.DoubleType()),
    T.StructField("diff_part_pct", T.DoubleType()),
    T.StructField("nivel_participacao", T.StringType()),
])

REFINED_COLUMNS = [f.name for f in REFINED.fields]
RAW_COLUMNS = [f.name for f in CONSTITUENT_ROWS.fields]
