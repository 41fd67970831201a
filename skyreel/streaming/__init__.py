"""Structured Streaming jobs over arriving observation and rating files.

Every job reads a folder of Parquet drops as a file stream, keeps its progress in a checkpoint
folder and writes its result under a table folder. Results are written per micro-batch id, so
a batch replayed after a restart rewrites the same output instead of applying twice. Running
a job again with the same folders resumes where the last completed batch stopped.
"""
