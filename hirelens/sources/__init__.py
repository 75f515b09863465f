"""Sources and sinks: declared-schema table loading, validated ingest, dataset writes."""
