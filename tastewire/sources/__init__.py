"""Data sources: topics, table replays, CSV exports, window output folders and the alert log."""
