"""I/O for Parquet tables, CSV files, delivery folders and the cluster's shared folder."""
