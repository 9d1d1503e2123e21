"""Table readers, the Parquet event archive and the versioned graph snapshots."""
