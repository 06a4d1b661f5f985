"""Sources and sinks: stored extract tables, folders of CSV extracts, CSV and Parquet outputs."""
