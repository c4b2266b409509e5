"""Source connectors for relational databases over JDBC and folders of Parquet tables."""
