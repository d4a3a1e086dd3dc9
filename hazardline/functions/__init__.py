"""Row-level Spark expressions: risk rules, parsers, timestamp arithmetic and distances."""
