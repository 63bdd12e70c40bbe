"""Writers: the topic log, the run manifest, quarantine tables, serving and lake tables."""
