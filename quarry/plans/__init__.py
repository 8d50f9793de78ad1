"""Jobs over the retail tables. Each job takes (spark, root) and returns a DataFrame.

``root`` is the folder holding the tables as ``<name>.parquet``. Jobs that write
take an optional output folder; without one they write under the session's
checkpoint folder.
"""
