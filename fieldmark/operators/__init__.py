"""Generic DataFrame -> DataFrame operators; they know keys and codes only as arguments."""
