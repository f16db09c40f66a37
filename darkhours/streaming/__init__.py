"""Structured Streaming jobs that incrementally update tables as new-layout files arrive.

Corrections arrive months late, so there is no watermark and late data is never dropped. State is
persisted in tables instead: each micro-batch logs its outages, looks up their previous versions,
and updates the job's tables for only those outages. Results are independent of arrival order,
batch boundaries and replays.
"""
