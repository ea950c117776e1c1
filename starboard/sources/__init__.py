"""Scans, stages, exports and table writes."""
