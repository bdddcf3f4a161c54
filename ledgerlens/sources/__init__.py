"""Landing-table readers, typed views, delimited text, table writes and ingestion."""
