"""Structured Streaming jobs that incrementally update warehouse tables.

Claims data can arrive years late and must not be dropped, so no job sets a watermark. Each entry point processes
all available data and stops. Rerunning it with the same `target` resumes from the checkpoint.
"""
