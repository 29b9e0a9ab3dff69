"""Writers for named files, CSV directories and Parquet tables."""
