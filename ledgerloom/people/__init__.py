"""JSON Lines decoding, storage, publishing and reporting for registered user records."""
