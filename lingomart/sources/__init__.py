"""File readers and writers for tables, landing folders, staging and the warehouse."""
