"""carteira: Spark jobs for daily index-portfolio snapshots.

A collector lands paged JSON responses listing the constituents of stock
indexes (ticker, company, share type, theoretical quantity, weight).  This
package turns those pages into typed, deduplicated daily snapshots, keeps a
raw Parquet store, refines it into day-over-day weight changes with weight
tiers, publishes the result as a partitioned catalog table, and offers the
analytics a data team runs over that history.  Every job is a DataFrame
plan: nothing passes row data through the Spark driver.

Subpackages
-----------
functions   column expressions (cleaning, paths, tiers, time)
sources     table readers, notification decoding, object listings
operators   DataFrame -> DataFrame jobs
sinks       Parquet, JSON and catalog writers
streaming   Structured Streaming versions of the incremental jobs
plans       named jobs taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
