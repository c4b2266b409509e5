"""Lake ingestion, plus auditing and repair of text lakes written by legacy imports."""
