"""Incremental table maintenance: apply corrections by writing only the changed rows."""
