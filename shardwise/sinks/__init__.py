"""Writers: text and CSV shards, single files, run-stamped folders, and tables."""
