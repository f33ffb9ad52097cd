"""Column helpers built from Spark expressions, and per-task helpers (HTML/XML parsing,
chunking, embedding, markup tokens) that run inside Arrow batches."""
