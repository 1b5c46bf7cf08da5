"""Multi-step plans (searches, components, reach, ingest) and the table jobs."""
