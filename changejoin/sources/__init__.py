"""Readers and writers for the keyed logs, raw broker records and outputs."""
