"""Document quality scoring: `classifier` combines random-indexing word `vectors` with a small neural `network`."""
