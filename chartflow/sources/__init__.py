"""Sources and sinks: tables, landed JSON files, catalog tables and JDBC."""
