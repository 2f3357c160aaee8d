"""Text-corpus operators for preparing training data: cleaning, de-duplication, mixing, packing and search."""
