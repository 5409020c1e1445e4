"""The daily ledger: one record per plate and UTC day, containing that day's distinct violations."""
