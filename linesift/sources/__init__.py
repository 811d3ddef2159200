"""Readers and writers: line tables, text/CSV/JSON folders and JDBC tables."""
