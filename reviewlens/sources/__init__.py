"""Readers and writers: the review feed, the film catalogue, CSV uploads and sinks."""
