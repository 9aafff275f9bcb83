"""The sections of the account report and their assembly into one row per account."""
