"""Structured Streaming jobs: incremental fact refresh and continuous SQL-log
screening.  Both keep their progress in checkpoints under a shared folder and
produce the same final tables as the batch jobs, whatever the batch sizes and
however often they are stopped and restarted."""
