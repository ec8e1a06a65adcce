"""General ledger processing: vouchers, postings and monthly balances."""
