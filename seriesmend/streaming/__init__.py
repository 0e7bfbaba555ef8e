"""Structured Streaming versions of the cleaning, curation and ingest jobs.

Each stream writes through ``foreachBatch`` into a run log keyed by batch id
(see ``plans.incremental``); the stream's checkpoint replays an unfinished
batch with the same input, and the batch's folder is overwritten as a whole,
so a restart after a stop neither loses nor duplicates rows.
"""
