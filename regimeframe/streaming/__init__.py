"""Incremental ingest with Structured Streaming: the monthly panel and monthly yield closes.

Both jobs keep the latest value of every (entity, series, month) cell in the streaming state
store, chosen by (timestamp, seq). Repeated deliveries cannot change that choice and late rows
or revisions simply win when they are newer, so the result depends neither on batch
boundaries nor on restarts: progress and state live in the checkpoint folder, and each
micro-batch upserts the changed rows into an entity-bucketed table.
"""
