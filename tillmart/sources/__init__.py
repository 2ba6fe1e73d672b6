"""Readers and writers: input tables, CSV uploads and exports, JDBC and stored tables."""
