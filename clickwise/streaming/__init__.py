"""Structured Streaming jobs: ingest, intent profiles, the bidder and its dashboard, online
lookups, daily drift and the continuous feature build."""
