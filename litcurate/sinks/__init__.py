"""Writers for versioned Parquet tables, CSV exports and directories of custom-named files."""
