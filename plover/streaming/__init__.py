"""Structured Streaming jobs. They reuse the batch transforms of ``plover.plans``
inside ``foreachBatch`` or streaming aggregations, checkpoint their progress, and
write outputs keyed by batch id so that a replayed batch rewrites, never duplicates."""
