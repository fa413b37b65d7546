"""Structured Streaming jobs over the revision feed.

No job sets a watermark, because revisions can arrive weeks late and must still be processed. Progress and state are
checkpointed in the job's store and batch writes are idempotent, so a restarted job resumes where it stopped.
"""
