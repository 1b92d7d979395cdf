"""Structured Streaming jobs: ledger recording, scoring and feature refresh.

Each stream keeps its progress in a checkpoint folder and writes every
micro-batch so that a replay of the same batch id rewrites the same output.
"""
