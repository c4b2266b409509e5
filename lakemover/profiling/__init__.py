"""Profile source tables before a migration to choose split keys, lake formats and column sizes."""
