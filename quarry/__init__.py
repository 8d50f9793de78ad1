"""quarry: table analytics on Spark.

Loading and writing CSV, JSON, Parquet, text and binary files; relational
queries; profiling, cleaning and validating data; reshaping and calendar
resampling; report tables; keyed batch changes; and incremental ingestion
with Structured Streaming. Every job is a plain function from DataFrames to a
DataFrame so that Catalyst sees the whole plan.
"""

__version__ = "0.1.0"
