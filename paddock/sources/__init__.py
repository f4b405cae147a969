"""Table loading, message envelopes and sinks."""
