"""Streaming jobs that incrementally update stored tables as files arrive.

Each job stores its tables and checkpoint in a folder named after it under ``output`` and resumes from
there. Late rows are never dropped, so no job sets a watermark.
"""
