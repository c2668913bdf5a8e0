"""Column expressions shared by the jobs: time arithmetic, rounding, text parsing.

All are built-in Spark expressions, so they run inside whole-stage code
generation with no Python on the executors.
"""
