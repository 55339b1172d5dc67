"""Data sources and sinks: feed files, Parquet tables, XML documents and temporary storage."""
