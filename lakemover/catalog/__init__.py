"""Migration planning based only on catalog metadata. The catalogs themselves are treated as large tables."""
