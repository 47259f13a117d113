"""Writers: keyed Parquet tables, reports and search documents."""
