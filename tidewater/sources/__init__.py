"""Readers for the activity tables, JSON documents, topics and JDBC tables."""
