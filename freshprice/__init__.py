"""freshprice: markdown pricing for perishable stock, written as Spark jobs.

The package turns raw ERP feeds (price conditions, stock changes, expiry
changes), store uploads, till lines, goods receipts and weather readings into
a daily freshness ledger, tier-rule or model-based markdown recommendations,
per-store work queues and an approval write-back loop.

Layout:
  sources/    declared schemas, typed readers, landing jobs
  functions/  column expressions shared by many operators (dates, money, text)
  operators/  DataFrame -> DataFrame building blocks
  plans/      whole jobs taking (spark, root) that read tables and return results
  streaming/  Structured Streaming versions of the landing and state jobs
"""

__version__ = "0.1.0"
