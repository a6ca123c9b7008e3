"""Writers for Parquet folders and catalog tables."""
