"""Structured Streaming jobs that incrementally update stored results as uploads arrive.

Uploads can arrive hours or years late, so no job drops rows with a watermark. Results do not depend
on batch boundaries or order, and each job resumes from its checkpoint on restart.
"""
