"""Reports on the ledger and the sighting archive, implemented as DataFrame transformations."""
