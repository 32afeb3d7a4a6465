"""Model training, inference and explanation. Rows stay in Spark; models and aggregates are collected."""
