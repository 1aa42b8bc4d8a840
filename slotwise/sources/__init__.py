"""Reading and writing booking tables: declared-schema Parquet reads, JSON
snapshots, table creation and appends, and JDBC import and export."""
