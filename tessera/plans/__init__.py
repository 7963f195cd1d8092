"""Per-round saved state for iterative jobs: lineage cuts, resume after a stop, bucketed rounds."""
