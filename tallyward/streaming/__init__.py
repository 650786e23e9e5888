"""Streaming jobs that update tables incrementally as files arrive.

Late data is always accepted, so no job uses a watermark. Each job resumes from the checkpoint in
its ``output_dir``, and its final result does not depend on batch boundaries, order or restarts.
Static tables, such as the dimensions, are read as of the start of the job.
"""
