"""Writers for ordered text reports and tables with atomic updates."""
