"""Data quality checks for the exports, the raw table, the topic and the job table."""
