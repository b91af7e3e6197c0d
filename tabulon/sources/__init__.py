"""Sources and sinks: declared schemas, file and JDBC connectors, extract cache."""
