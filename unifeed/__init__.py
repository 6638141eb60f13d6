"""unifeed: member-record reconciliation and data-quality jobs on Spark.

Three differently shaped member feeds are landed as raw records, conformed to one
typed schema, matched on an exact person key, and collapsed to one golden record
per person by source priority, with lineage back to every contributing row. A
declarative rule suite checks every layer and logs its results.

Sub-packages:

* ``functions``  -- column expressions (name, date, ZIP, plan and key cleansing).
* ``sources``    -- feed definitions and readers (Parquet tables, CSV and JSON files).
* ``operators``  -- DataFrame -> DataFrame building blocks (conform, stage, survive,
  ids, quality checks, layer contracts, fuzzy matching, sketches, table store).
* ``plans``      -- end-to-end jobs and reports built from the operators.
* ``streaming``  -- Structured Streaming versions of landing and reconciliation.
"""

__version__ = "0.1.0"
