"""Table schemas and readers, text and JSON formats, and versioned snapshots."""
