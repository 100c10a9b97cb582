"""Output storage: shared directories, versioned tables and report files."""
