"""DataFrame -> DataFrame operators over panels, profiles and stored results."""
