"""PII detection with weak supervision: labeling functions (`labelers`), training (`model`) and inference (`detection`)."""
