"""Remove long repeated substrings (`removal`) by grouping candidate segments (`stretches`) into a run-length `index`."""
