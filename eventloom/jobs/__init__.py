"""Job entry points that run end-to-end workflows from paths and settings."""
