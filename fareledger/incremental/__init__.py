"""Incremental tables that upsert new and corrected records without a full reload."""
