"""Column expressions: id checks, URL encoding, strict JSON bodies and fetch outcomes."""
