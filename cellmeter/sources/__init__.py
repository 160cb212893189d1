"""Data sources and archive storage: the Kafka topic, stored tables and Parquet directories."""
