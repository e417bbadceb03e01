"""Writers: text lines, JSON, per-key folders and replay-safe keyed batch output."""
