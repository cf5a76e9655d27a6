"""Readers and writers: deliveries, CSV exports, versioned state tables, JDBC."""
