"""Shared column expressions that define each click log concept in one place. All of them run in the JVM."""
