"""PII detection and masking using regex patterns, plus a trained tagger for the cases they miss."""
