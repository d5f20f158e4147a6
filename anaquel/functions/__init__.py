"""Row-level expressions built from native Spark SQL functions. Only `unusual_json` uses Python UDFs."""
