"""Read and write web archives (WARC, ISO 28500), and extract metadata and plain text from responses."""
