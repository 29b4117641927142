"""Structured Streaming jobs over trip deliveries and raw trip files.

Sources are folders that receive new files; every job keeps its progress in a
checkpoint location, so a restart resumes after the last committed
micro-batch. Sinks are written idempotently per micro-batch, so a replayed
batch changes nothing.
"""
