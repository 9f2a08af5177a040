"""Table schemas, plus readers and writers for tables and files."""
