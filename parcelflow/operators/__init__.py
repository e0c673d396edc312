"""DataFrame-to-DataFrame operators: decoding, batching, summaries and reports."""
