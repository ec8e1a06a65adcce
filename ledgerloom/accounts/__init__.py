"""Chart of accounts and stored balances: reports, id assignment, partitioning and table copies."""
