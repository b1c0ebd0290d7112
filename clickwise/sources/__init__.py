"""Readers, decoders and writers for the job's tables."""
