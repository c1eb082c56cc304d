"""shoplens: retail analytics on Spark.

A library of DataFrame operators and jobs that turn an online shop's raw
extracts (shopper accounts, product catalog, order lines, web sessions and
reviews) into curated tables, data-quality audits, sales, customer, product,
funnel and RFM analyses, a repurchase model and BI marts.

Layout:
    sources    declared schemas, raw readers, Parquet and CSV sinks
    functions  column-level helpers (calendar, whole days, ratios, rounding,
               quantiles, bins)
    operators  DataFrame -> DataFrame operators, one module per subject
    plans      jobs that read a folder of raw tables, run operators, write
               their outputs and return a result DataFrame
    streaming  Structured Streaming jobs over arriving order lines and sessions
"""

__version__ = "0.1.0"
