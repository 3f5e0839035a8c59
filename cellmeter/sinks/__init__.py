"""Writers for event archives and streaming output."""
