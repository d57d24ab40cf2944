"""Marketing analytics on Apache Spark, from raw ad and shop feeds to KPIs, attribution and models."""
