"""End-to-end jobs. Each public job takes ``(spark, root)``: a session and the folder of input tables."""
