"""Generic set-based operators used by the business plans."""
