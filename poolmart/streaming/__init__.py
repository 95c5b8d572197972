"""Structured Streaming jobs that keep tables current as landed files arrive.

Each job reads a landing folder as a file stream and upserts every
micro-batch with ``foreachBatch``. The stream checkpoint records which files
were consumed, and every upsert is idempotent, so a batch replayed after a
restart changes nothing and the final tables do not depend on batch sizes.
"""
