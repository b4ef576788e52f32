"""Readers and writers: landed tables, Kafka-shaped topics and versioned snapshots."""
