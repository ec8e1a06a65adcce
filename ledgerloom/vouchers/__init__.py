"""Voucher message assembly and merging, and reports on voucher lines."""
