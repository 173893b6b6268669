"""Jobs over one folder of shop tables, each taking ``(spark, root)``:
reporting and analytics, loading and publishing, uploads and generation."""
