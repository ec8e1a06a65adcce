"""Text corpus jobs: word counts, line statistics and a storage round-trip check."""
