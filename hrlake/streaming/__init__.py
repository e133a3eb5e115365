"""Structured Streaming jobs over the candidate topic.

Layers, each a streaming query with its own checkpoint:
  land      topic -> raw table, one row per (msg_partition, msg_offset)
  ingest    raw table -> candidate documents and a quarantine of undecodable records
  latest    documents -> current state per candidate (upsert by candidateid)
  counts    documents -> running counts per gender or age
  score     documents -> hiring probability per record
"""
