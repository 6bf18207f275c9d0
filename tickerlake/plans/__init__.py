"""One job per named result, each a function of ``(spark, base_dir)``."""
