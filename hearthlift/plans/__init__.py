"""Batch jobs. Each reads named tables and directories, applies operators and models, and writes its outputs."""
