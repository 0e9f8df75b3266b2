"""Structured Streaming jobs: listing ingest with quarantine and upsert, a live
neighbourhood profile, geocoder-response ingest and valuation de-duplication.

Each job checkpoints its progress in the shared work folder, so a stopped job
resumes where it left off; every sink is idempotent per micro-batch, so a
replayed batch changes nothing.
"""
