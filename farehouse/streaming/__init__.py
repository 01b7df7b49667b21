"""Structured Streaming jobs over the submission feed and delivered files.

Each job takes a streaming DataFrame and an output folder, processes all available data and returns
its output table. Rerunning it on the same folder, hourly or after a crash, resumes from the checkpoint.
"""
