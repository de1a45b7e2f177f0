"""DataFrame-to-DataFrame operators for ingest, decisions, fraud, postings and reports."""
