"""Sources and sinks: Parquet tables, the extract archive, CSV files and folders, workbooks, JDBC."""
