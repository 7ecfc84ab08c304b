"""Table readers, the file-backed message topic and hour-partitioned rollup storage."""
