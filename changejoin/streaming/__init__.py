"""Restartable Structured Streaming forms of the jobs.

Every job takes streaming DataFrames (a file source or the broker), a folder
for its outputs and a checkpoint folder. Outputs are written per micro-batch
id with overwrite, or through the exactly-once file sink, so a batch retried
after a failure leaves one copy of each row; the checkpoint makes a restart
resume after the last consumed input.
"""
