"""Streaming jobs that update stored results as files arrive in an input table's folder.

Each job checkpoints under its ``output_dir`` and resumes from that checkpoint when restarted with
the same folder. Late records are always accepted, so no job sets a watermark.
"""
