"""Writers for reports: Parquet, JSON, text, JDBC and key-value stores."""
