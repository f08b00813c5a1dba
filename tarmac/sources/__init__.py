"""Sources and sinks: declared schemas, typed readers, snapshot tables,
chunked extraction with restart, and source validation."""
