"""Database-level jobs that orchestrate discovery, import, attachment and promotion, with per-table reporting."""
