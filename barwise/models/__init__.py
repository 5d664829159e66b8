"""Model fitting and scoring run inside Spark tasks, one model per group."""
