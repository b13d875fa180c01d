"""Table schemas, readers, ingestion jobs and result sinks."""
