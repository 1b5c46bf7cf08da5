"""Table schemas and readers, topic records, and snapshot tables."""
