"""Raw (ODS) layer: ingestion, archiving, replication and validation of the source topics."""
