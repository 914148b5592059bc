"""DataFrame-to-DataFrame operators: validation, retail, corpus, windows and sketches."""
