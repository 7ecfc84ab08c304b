"""DataFrame operators: ingest, message decoding, rollups and serving views."""
