"""Structured Streaming jobs for incremental loading, scoring, monitoring and refitting.

Each ``*_writer`` takes a stream from any source and returns a writer for the caller to trigger and
start. Each ``stream_*`` job runs a writer over all available files in a data directory and returns
the stored result. Rerunning a job with the same ``output_dir`` processes only new files.

No job uses a watermark, because duplicates and late rows must be handled however late they arrive.
"""
