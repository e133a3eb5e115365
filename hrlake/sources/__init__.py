"""Readers and writers: Parquet inputs, CSV, JDBC, JSON Lines, dated snapshots and topics."""
