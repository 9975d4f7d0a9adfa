"""Sources and sinks: raw extract readers, CSV ingestion and the catalog
layers the warehouse stores its tables in."""
