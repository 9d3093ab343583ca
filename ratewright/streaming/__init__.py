"""Streaming jobs. Each job processes all available input, writes its result and stops.

Rerunning a job with the same ``output`` directory resumes from its checkpoint.
"""
