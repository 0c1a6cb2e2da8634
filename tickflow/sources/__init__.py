"""Readers, decoders and sinks for the trade feed, the trade log and the metric store."""
