"""End-to-end jobs: extraction runs, datasets, store maintenance, resumable and incremental extracts."""
