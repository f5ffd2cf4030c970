"""Log schemas, and readers for stored tables, file directories and Kafka topics."""
