"""Link graph algorithms: PageRank and reachability."""
