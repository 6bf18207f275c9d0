"""DataFrame -> DataFrame building blocks: bars, macro payloads, upsert,
latest-per-key, dimensions, marts, quality checks and serving shapes."""
