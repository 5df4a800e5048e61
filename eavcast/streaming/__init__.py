"""Structured Streaming jobs over the answer stream.

Each job reads answers with ``readStream`` and merges every micro-batch
into a bucketed, versioned table (``eavcast.sources.versioned``) from
``foreachBatch``.  The merges are idempotent (a replayed batch gives the
same table) and each commits atomically, so together with the stream's own
checkpoint a restart neither loses nor double-counts answers.  No watermark
is used: late answers are never dropped.
"""
