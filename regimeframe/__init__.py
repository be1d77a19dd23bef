"""regimeframe: monthly macro-regime analytics over many economies, built on Spark DataFrames.

The package turns landed provider observations into a gap-free monthly panel per economy,
derives growth rates, lags and curve signals, labels each month with one of four regimes,
trains and evaluates a classifier with MLlib, and produces dashboard panels, contradiction
alerts and briefing texts as tables.

Layout:
    sources    declared schemas, table readers, CSV/JSON exchange
    functions  column expressions shared by the operators (rounding, dates, text)
    operators  DataFrame -> DataFrame building blocks
    plans      end-to-end jobs that read tables, write results and return DataFrames
    streaming  incremental versions of the ingest jobs
"""

__version__ = "0.1.0"
