"""The session report and its steps: task parameters, sessions, filters, counters and ratios."""
