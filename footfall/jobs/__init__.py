"""Batch jobs that write data: reports, exports, loads and table maintenance. Each is safe to interrupt and rerun."""
