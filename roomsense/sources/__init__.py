"""Readers for the stored inputs: declared schemas, raw envelopes and files."""
