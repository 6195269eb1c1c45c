"""Writers: files, JDBC tables, Kafka payloads."""
