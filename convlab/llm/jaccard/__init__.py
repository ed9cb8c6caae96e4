"""Exact similarity `join` on word shingles, with pair verification in `tiles` and connected `components`."""
