"""Generic DataFrame operators with no tree- or park-specific logic."""
