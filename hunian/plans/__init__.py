"""Jobs composed from the operators: cleaning prefix, outputs, reports, ingest and monitoring."""
