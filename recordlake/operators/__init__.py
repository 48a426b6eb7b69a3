"""DataFrame -> DataFrame operators of the ingest, curation and audit steps."""
