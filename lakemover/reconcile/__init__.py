"""Source-to-target reconciliation, from row counts down to individual values."""
