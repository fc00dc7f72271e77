"""PII detection and masking using exact patterns, plus a conditional random field for the formats they miss."""
