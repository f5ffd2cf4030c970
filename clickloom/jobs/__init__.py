"""Job entry points that read a source, checkpoint their progress and write outputs."""
