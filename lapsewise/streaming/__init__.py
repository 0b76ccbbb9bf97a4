"""Tables maintained incrementally from streams of order events, delivered files and campaign contacts.

Events can arrive weeks late and must not be dropped, so no job uses a watermark. Long-lived state is stored
in Parquet tables, which each job updates idempotently once per micro-batch.
"""
