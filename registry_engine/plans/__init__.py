"""End-to-end jobs: dashboard, search, lead lists, profiles, checks and ingest."""
