"""Dataset specs, readers and writers for files and JDBC databases."""
