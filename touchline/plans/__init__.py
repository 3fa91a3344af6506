"""The composed jobs: ingest, build, enrich, measure and publish leads."""
