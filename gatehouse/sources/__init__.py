"""Data sources and sinks: explicit schemas, Parquet tables, versioned outputs, documents, databases and feeds."""
