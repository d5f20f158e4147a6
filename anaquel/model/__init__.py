"""The data model: validation rules, collection schemas, and foreign keys between tables."""
