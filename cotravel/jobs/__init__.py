"""File-based jobs that can be rerun after an interruption.

Jobs that read text accept a ``quarantine_path`` for malformed lines. Without one they run in strict
mode and fail on a malformed line before writing any output.
"""
