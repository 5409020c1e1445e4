"""Models trained on the archive and the ledger. All are deterministic across runs."""
