"""Structured Streaming versions of the detections, the delivery monitor and ingestion.

Log objects arrive in batches, some very late. Stateless detections append
findings as rows arrive. Stateful ones never drop a late row: each
micro-batch lands its candidate rows in a durable state table and the days
it touched are recomputed from that table and replaced in the sink. Every
write is keyed by the micro-batch id, so a batch replayed after a failure
overwrites its own output and a restart neither loses nor repeats findings.
"""
