"""Bronze ingestion: collect platform responses, split them into events, then validate and merge the events."""
